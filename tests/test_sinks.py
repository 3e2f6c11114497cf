"""Sinks write micro-batches idempotently and atomically, and delete only their own files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedtide.sinks import keyed_table, versioned_files
from feedtide.sinks.batch_folders import BatchFolderSink, TextFolderSink
from feedtide.sinks.keyed_table import CopyOnWriteTable, MergeOnReadTable
from feedtide.storage import Location, new_scratch_location
from feedtide.streaming.carry import BatchStateTable
from feedtide.streaming.ledger import FirstSeenTable
from tests.support.compare import read_saved_text, collect_sorted_tuples

SCHEMA = "id BIGINT, n BIGINT"


def counts(spark, ids, n=1):
    return spark.range(ids.start, ids.stop, numPartitions=2).withColumn("n", F.lit(n))


def create_failing_df(spark):
    failing_col = F.when(F.col("id") == 3, F.raise_error("executor lost")).otherwise(1)
    return counts(spark, range(4)).withColumn("n", failing_col)


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture(params=["copy on write", "merge on read"])
def table(request, location):
    if request.param == "copy on write":
        return CopyOnWriteTable(location, SCHEMA, ["id"], summed)
    return MergeOnReadTable(location, SCHEMA, summed)


def test_scratch_locations_are_unique_and_under_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in new_scratch_location(spark, "test").path
    )
    assert (
        new_scratch_location(spark, "test").path
        != new_scratch_location(spark, "test").path
    )


def test_batch_folder_writes_are_idempotent_and_atomic(spark, location):
    sink = BatchFolderSink(location, SCHEMA)
    with pytest.raises(Exception, match="executor lost"):
        sink.write(create_failing_df(spark), 0)
    assert collect_sorted_tuples(sink.read()) == []
    assert sink.write(counts(spark, range(2)), 0)
    assert not sink.write(counts(spark, range(9)), 0)
    assert collect_sorted_tuples(sink.read()) == [(0, 1), (1, 1)]


def test_text_output_is_sorted_when_read_in_filename_order(
    spark, location, tmp_path, capsys
):
    df = spark.range(100).repartition(4)
    for _ in range(2):
        TextFolderSink(location).write_lines(
            df, F.col("id").cast("string"), 0, ["id"], echo=True
        )
    assert (
        read_saved_text(tmp_path)
        == capsys.readouterr().out
        == "".join(f"{n}\n" for n in range(100))
    )


def test_merge_is_idempotent_and_atomic(spark, table):
    assert collect_sorted_tuples(table.read()) == []
    table.merge(counts(spark, range(2)), 0)
    with pytest.raises(Exception, match="executor lost"):
        table.merge(create_failing_df(spark), 1)
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 1)]
    for version in (1, 1, 0):
        table.merge(counts(spark, range(1, 3), 10), version)
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 11), (2, 10)]


def test_read_snapshot_is_isolated_from_later_merge(spark, table):
    table.merge(counts(spark, range(1)), 0)
    snapshot = table.read()
    table.merge(counts(spark, range(1)), 1)
    assert collect_sorted_tuples(snapshot) == [(0, 1)]


def test_copy_on_write_rewrites_only_affected_files(spark, location, monkeypatch):
    monkeypatch.setattr(keyed_table, "SMALL_FILE_BYTES", 0)
    table = CopyOnWriteTable(location, SCHEMA, ["id"])
    table.merge(counts(spark, range(2)), 0)
    initial_files = set(table.files())
    table.merge(counts(spark, range(2, 4)), 1)
    files_before_upsert = set(table.files())
    table.merge(counts(spark, range(3, 5), 7), 2)
    assert files_before_upsert & set(table.files()) == initial_files
    assert collect_sorted_tuples(table.read()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 7),
        (4, 7),
    ]


def test_merge_on_read_compacts_deltas_without_rewriting_large_base(spark, location):
    table = MergeOnReadTable(location, SCHEMA, summed)
    table.merge(counts(spark, range(5000)), 0)
    base_files = set(table.files())
    for version in range(1, 13):
        table.merge(counts(spark, range(2)), version)
    assert base_files <= set(table.files())
    assert len(table.files()) <= len(base_files) + 5
    assert collect_sorted_tuples(table.read().filter("id < 3")) == [
        (0, 13),
        (1, 13),
        (2, 1),
    ]


def test_replaced_files_are_removed_only_by_their_writer(
    spark, location, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_files, "RETENTION_SECONDS", 0)
    CopyOnWriteTable(location, SCHEMA, ["id"]).merge(counts(spark, range(1), 0), 0)
    resumed = CopyOnWriteTable(location, SCHEMA, ["id"])
    for version in (1, 2, 3):
        resumed.merge(counts(spark, range(1), version), version)
    on_disk = pq.read_table(list(tmp_path.rglob("*.parquet")))
    assert sorted(on_disk["n"].to_pylist()) == [0, 3]
    assert pq.read_table(resumed.replaced_files())["n"].to_pylist() == [0]


def test_replayed_micro_batch_gets_same_state(spark, location):
    state = BatchStateTable(location, SCHEMA)
    assert collect_sorted_tuples(state.before(0)) == []
    for batch_id in (0, 1, 4):
        state.leave(counts(spark, range(1), batch_id), batch_id)
    assert len(location.names()) == 2
    resumed = BatchStateTable(location, SCHEMA)
    assert collect_sorted_tuples(resumed.before(4)) == [(0, 1)]
    assert collect_sorted_tuples(resumed.leave(counts(spark, range(9)), 4)) == [(0, 4)]


def test_first_seen_table_deduplicates_keys_across_batches(spark, location):
    first_seen = FirstSeenTable(location, SCHEMA, ["id"])
    assert collect_sorted_tuples(first_seen.admit(counts(spark, range(2)), 0)) == [
        (0, 1, 0),
        (1, 1, 0),
    ]
    assert collect_sorted_tuples(first_seen.admit(counts(spark, range(0)), 1)) == []
    for _ in range(2):
        assert collect_sorted_tuples(
            first_seen.admit(counts(spark, range(1, 3), 5), 2)
        ) == [(2, 5, 2)]
