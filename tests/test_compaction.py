"""Tests that compaction detects every changed row and minimizes shuffling."""

from pyspark.sql.functions import col, lit, nullif, when

from fleetledger.schemas import INT, LONG, build_schema
from fleetledger.sources.compaction import CompactionResult, compact
from fleetledger.sources.store import Store, Table
from tests.builders import values

PARTITIONED_TABLE = Table("split", build_schema(id=LONG, day=INT), "day")


def test_detects_missing_added_and_modified_rows(spark):
    before_df = spark.range(5000).withColumn("day", lit(1))
    after_df = before_df.filter("id > 0").withColumn("day", when(col("id") != 7, 1))
    diff_df = CompactionResult(
        PARTITIONED_TABLE, before_df, after_df.union(after_df.filter("id = 9")), 1, 1
    ).differences()
    assert values(diff_df, "id", "changed_rows") == [(0, 1), (7, 1), (7, 1), (9, 1)]


def test_compares_unchanged_rows_without_shuffle(spark):
    before_df = spark.range(5000).withColumn("day", lit(1))
    after_df = before_df.withColumn("id", 4999 - col("id"))
    diff_df = CompactionResult(
        PARTITIONED_TABLE, before_df, after_df, 1, 1
    ).differences()
    assert "Exchange" not in diff_df._jdf.queryExecution().executedPlan().toString()
    assert diff_df.isEmpty()


def test_compacts_each_large_partition_in_separate_task(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for start_id in (0, 30_000):
        df = spark.range(start_id, start_id + 30_000).withColumn("day", col("id") % 2)
        store.publish(append={PARTITIONED_TABLE: df})
    (result,) = compact(store, {PARTITIONED_TABLE: store.read(PARTITIONED_TABLE)})
    assert (result.files_before, result.files_after) == (4, 2)
    assert len({path.rpartition("/")[2] for path in result.after.inputFiles()}) == 2

    store.publish(
        append={
            PARTITIONED_TABLE: spark.range(1, 4).withColumn("day", nullif("id", lit(3)))
        }
    )
    (result,) = compact(store, {PARTITIONED_TABLE: store.read(PARTITIONED_TABLE)})
    assert (result.files_before, result.files_after) == (5, 4)
    row_counts = dict(result.after.groupBy("day").count().collect())
    assert row_counts == {0: 30_000, 1: 30_001, 2: 1, None: 1}
