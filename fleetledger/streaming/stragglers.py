"""Recovery of late rows that a watermark would otherwise drop silently.

A late row is either a duplicate of an already processed row or a new record. To distinguish them,
each job stores the keys it has seen in a narrow table. Only batches with late rows scan that
table, and the query's own state stays bounded.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from fleetledger.functions.basic import is_true
from fleetledger.functions.clock import to_zoned_timestamp
from fleetledger.operators.joins import lookup_join
from fleetledger.scratch import materialize
from fleetledger.sources.filesystem import FileSystem
from fleetledger.sources.store import Store, Table
from fleetledger.streaming.jobs import StreamJob


def find_unseen_late_rows(late_df: DataFrame, seen_keys_df: DataFrame) -> DataFrame:
    """Return the distinct late rows whose keys are not in ``seen_keys_df``."""
    if late_df.isEmpty():
        return late_df.limit(0)
    late_df = materialize(late_df.distinct())
    join_keys = seen_keys_df.columns
    # Semi-join the large key table first to avoid shuffling it when there are few late rows.
    return lookup_join(
        late_df,
        lookup_join(seen_keys_df, late_df, join_keys, "left_semi"),
        join_keys,
        "left_anti",
    )


class WatermarkedJob(StreamJob):
    """A job that captures late rows by also routing its input around the stateful operator."""

    #: The keys of all rows received so far.
    seen: Table

    @staticmethod
    def _with_bypass(
        emitted_df: DataFrame, input_df: DataFrame, event_time: Column | str
    ) -> DataFrame:
        """Union the stateful operator's output with its input.

        This preserves rows the operator drops because their ``event_time`` is behind the watermark.
        """
        bypass_df = input_df.select(
            struct("*").alias("arriving"),
            unix_micros(to_zoned_timestamp(event_time)).alias("due"),
        )
        output_df = emitted_df.select(struct("*").alias("released"))
        return output_df.unionByName(bypass_df, allowMissingColumns=True)

    @abstractmethod
    def _outputs(
        self, emitted_df: DataFrame, unseen_late_df: DataFrame, store: Store
    ) -> Mapping[Table, DataFrame]:
        """Return the rows to append per table, given the operator's output and unseen late rows."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = is_true(col("due") <= self._watermark_before(batch_id))
        key = struct(*[f"arriving.{name}" for name in self.seen.schema.names])
        routed_df = batch_df.select(
            "released",
            when(is_late, col("arriving")).alias("overdue"),
            when(~is_late & col("arriving").isNotNull(), key).alias("in_time"),
        )
        super()._on_batch(routed_df, batch_id)

    def _apply(
        self, batch_df: DataFrame, store: Store, marks: Mapping[str, int]
    ) -> None:
        emitted_df, late_df, on_time_keys_df = (
            batch_df.filter(col(route).isNotNull()).select(f"{route}.*")
            for route in batch_df.columns
        )
        unseen_late_df = find_unseen_late_rows(late_df, store.read(self.seen))
        keys_df = on_time_keys_df.union(unseen_late_df.select(on_time_keys_df.columns))
        outputs = self._outputs(emitted_df, unseen_late_df, store)
        store.publish(append={**outputs, self.seen: keys_df}, marks=marks)

    def _watermark_before(self, batch_id: int) -> int:
        """Return the late-row cutoff (the previous batch's watermark) in epoch microseconds."""
        if not batch_id:
            return 0
        # Read the offset log because, unlike query progress reports, it survives a restart.
        offset_path = f"{self.folder}/_checkpoint/offsets/{batch_id - 1}"
        metadata = (
            FileSystem(self.spark, offset_path).read_text(offset_path).splitlines()[1]
        )
        return json.loads(metadata)["batchWatermarkMs"] * 1000
