"""Tests that workers use Arrow's system memory pool, which lets them release unused memory."""

import pyarrow as pa

from fleetledger.llm import tasks


def test_worker_group_by_uses_system_allocator(spark):
    def measure_group_by_memory(batches):
        table = pa.Table.from_batches(batches)
        pool = pa.system_memory_pool()
        baseline_bytes = pool.bytes_allocated()
        groups = table.group_by("id", use_threads=False).aggregate([])
        allocated_bytes = pool.bytes_allocated() - baseline_bytes
        yield pa.record_batch({"groups": [len(groups)], "held": [allocated_bytes]})

    df = spark.range(50_000, numPartitions=1)
    (result,) = tasks.map_batches(
        df, measure_group_by_memory, "groups long, held long"
    ).collect()
    assert result.groups == 50_000
    assert result.held >= 8 * result.groups
