"""Tests for the table store and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, nullif, raise_error

from fleetledger import scratch
from fleetledger.schemas import INT, LONG, build_schema
from fleetledger.sources.store import Store, Table
from tests.builders import values

UNPARTITIONED_TABLE = Table("plain", build_schema(id=LONG))
PARTITIONED_TABLE = Table("split", build_schema(id=LONG, day=INT), "day")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a store")


def test_appends_accumulate_and_replace_preserves_snapshot_isolation(spark, root):
    store = Store(spark, root)
    assert store.read(UNPARTITIONED_TABLE).collect() == []
    store.publish(append={UNPARTITIONED_TABLE: spark.range(2)})
    store.publish(append={UNPARTITIONED_TABLE: spark.range(2, 3)}, marks={"batch": 7})
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    store.publish(replace={UNPARTITIONED_TABLE: snapshot_df.filter("id > 0")})

    reopened = Store(spark, root)
    assert values(snapshot_df, "id") == [0, 1, 2]
    assert values(reopened.read(UNPARTITIONED_TABLE), "id") == [1, 2]
    assert reopened.mark("batch") == 7
    assert len(reopened.unused_folders()) == 2


def test_partition_values_round_trip_including_nulls(spark, root):
    store = Store(spark, root)
    for df in (spark.range(0), spark.range(2), spark.range(2, 3)):
        store.publish(
            append={PARTITIONED_TABLE: df.withColumn("day", nullif("id", lit(1)))}
        )
    assert values(store.read(PARTITIONED_TABLE), "id", "day") == [
        (0, 0),
        (1, None),
        (2, 2),
    ]


def test_publish_is_atomic_when_one_write_fails(spark, root):
    failing_df = spark.range(1).withColumn("day", raise_error(lit("disk on fire")))
    with pytest.raises(Exception, match="disk on fire"):
        Store(spark, root).publish(
            append={UNPARTITIONED_TABLE: spark.range(3), PARTITIONED_TABLE: failing_df}
        )
    assert Store(spark, root).read(UNPARTITIONED_TABLE).collect() == []


def test_stale_writer_fails_with_commit_conflict(spark, root):
    writer = Store(spark, root)
    stale_writer = Store(spark, root)
    writer.publish(append={UNPARTITIONED_TABLE: spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.publish(append={UNPARTITIONED_TABLE: spark.range(5)})
    assert values(Store(spark, root).read(UNPARTITIONED_TABLE), "id") == [0]


def test_store_can_be_moved(spark, tmp_path):
    Store(spark, str(tmp_path / "here")).publish(
        append={UNPARTITIONED_TABLE: spark.range(2)}
    )
    (tmp_path / "here").rename(tmp_path / "there")
    moved = Store(spark, str(tmp_path / "there"))
    assert values(moved.read(UNPARTITIONED_TABLE), "id") == [0, 1]
    assert moved.unused_folders() == []


def test_folders_published_after_opening_are_not_reported_unused(spark, root):
    stale_reader = Store(spark, root)
    Store(spark, root).publish(append={UNPARTITIONED_TABLE: spark.range(2)})
    assert stale_reader.unused_folders() == []


def test_publish_rejects_missing_columns(spark, root):
    with pytest.raises(ValueError, match="day"):
        Store(spark, root).publish(append={PARTITIONED_TABLE: spark.range(1)})


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_data_dir(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_data_dir(scratch.materialize(spark.range(1)))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def make_stub_session(master, conf):
    """Return a SparkSession stub with the given master and configuration."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "x").startswith("hdfs:///shared/x-")


def test_scratch_path_falls_back_to_local_disk_only_in_local_mode(spark, monkeypatch):
    def make_unconfigured_session():
        session = spark.newSession()
        monkeypatch.setattr(session.conf, "get", lambda name, default: default)
        return session

    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.new_scratch_path(make_unconfigured_session(), "x").startswith(
        "file:"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_unconfigured_session(), "x")
