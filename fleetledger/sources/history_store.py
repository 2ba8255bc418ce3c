"""The central run history store, which merges and deduplicates overlapping deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from fleetledger.functions.clock import timestamp_literal
from fleetledger.operators.constraints import Unique, enforce_constraints
from fleetledger.operators.history import (
    deduplicate_and_partition_by_date,
    filter_keys_by_instance_range,
)
from fleetledger.schemas import (
    HISTORY_EXPORTS,
    HISTORY_KEY,
    LONG,
    RUN_HISTORY,
    STRING,
    build_schema,
)
from fleetledger.scratch import materialize, scratch_scope
from fleetledger.sources.raw_history import (
    deduplicate_valid_records,
    malformed_records,
    parse_records,
)
from fleetledger.sources.store import Store, Table

HISTORY = Table(
    "run_history",
    build_schema(RUN_HISTORY, export_file=STRING, record_no=LONG),
    "run_date",
)
MALFORMED = Table("malformed_records", HISTORY_EXPORTS)
LAST_DELIVERY = Table(
    "last_delivery",
    build_schema(
        export_file=STRING,
        records=LONG,
        malformed=LONG,
        repeated=LONG,
        already_landed=LONG,
        inserted=LONG,
    ),
)


class HistoryStore:
    """Append-only store of deduplicated run history, partitioned by ``run_date``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root)

    @property
    def is_empty(self) -> bool:
        """Whether no history has been loaded or merged yet."""
        return not self.store.has(HISTORY)

    @property
    def rows(self) -> DataFrame:
        """The ingested history, with the source file and record number of each merged row."""
        return self.store.read(HISTORY)

    @property
    def quarantine(self) -> DataFrame:
        """The malformed records from all deliveries."""
        return self.store.read(MALFORMED)

    def load(self, history_df: DataFrame) -> None:
        """Initialize an empty store with the deduplicated rows of an existing history table."""
        if not self.is_empty:
            raise ValueError(f"{self.store.root} already holds history")
        null_lineage = {"export_file": lit(None), "record_no": lit(None)}
        deduplicated_df = deduplicate_and_partition_by_date(history_df).withColumns(
            null_lineage
        )
        self.store.publish(append={HISTORY: deduplicated_df}, arranged=True)

    def merge(self, exports_df: DataFrame, collected_at: datetime) -> DataFrame:
        """Insert the new rows of a raw delivery and quarantine its malformed records.

        Returns counts of malformed, duplicate, previously ingested and inserted records for each
        export file. Merging the same delivery again leaves the history and quarantine unchanged.
        """
        with scratch_scope(self.store.spark):
            parsed_df = materialize(parse_records(exports_df))
            existing_keys_df = filter_keys_by_instance_range(
                self.rows, parsed_df
            ).withColumn("has_landed", lit(True))
            valid_df = materialize(
                deduplicate_valid_records(parsed_df).join(
                    existing_keys_df, HISTORY_KEY, "left"
                )
            )
            new_df = valid_df.filter(col("has_landed").isNull())
            self.store.publish(
                append={
                    HISTORY: new_df.withColumn(
                        "collected_at", timestamp_literal(collected_at)
                    ),
                    MALFORMED: malformed_records(parsed_df).subtract(self.quarantine),
                },
                replace={LAST_DELIVERY: _summarize_delivery(parsed_df, valid_df)},
            )
        return self.store.read(LAST_DELIVERY)

    def verify(self) -> None:
        """Raise ``ConstraintViolation`` if the store contains duplicate history keys."""
        constraint = Unique(HISTORY.name, "instance_id", within=("server_name",))
        enforce_constraints({HISTORY.name: self.rows}, [constraint])


def _summarize_delivery(parsed_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    parsed_counts_df = parsed_df.groupBy("export_file").agg(
        count("*").alias("records"), count_if("is_malformed").alias("malformed")
    )
    valid_counts_df = valid_df.groupBy("export_file").agg(
        count("has_landed").alias("already_landed"),
        count_if(col("has_landed").isNull()).alias("inserted"),
    )
    return (
        parsed_counts_df.join(valid_counts_df, "export_file", "left")
        .fillna(0)
        .withColumn("repeated", expr("records - malformed - already_landed - inserted"))
    )
