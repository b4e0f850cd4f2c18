"""Tests for versioned tables: snapshot isolation and write cost."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.feeds import make_df
from waybill.sources import lake as lake_module
from waybill.sources.lake import ConcurrentWriteError, Lake
from waybill.sources.scratch import materialize, get_scratch_dir
from waybill.tables import Table

ITEMS = Table("shop.items", {"k": "bigint", "v": "string"}, key="k", bucketed=True)
LOG = Table("shop.log", ITEMS.types)


def items(spark, values):
    return make_df(spark, ITEMS, values.items())


def test_unwritten_table_is_empty_with_its_declared_schema(lake):
    assert lake.read(ITEMS).dtypes == list(ITEMS.types.items())
    assert lake.read(ITEMS).isEmpty()


def test_multi_table_commit_is_atomic(spark, lake):
    lake.store(ITEMS, items(spark, {1: "old"}))
    with pytest.raises(OSError), lake.publishing() as txn:
        txn.replace(ITEMS, items(spark, {1: "new"}))
        txn.append(LOG, items(spark, {1: "new"}))
        assert_rows_equal(txn.read(ITEMS), [(1, "new")])
        assert_rows_equal(lake.read(ITEMS), [(1, "old")])
        raise OSError("stopped half way")
    assert_rows_equal(lake.read(ITEMS), [(1, "old")])
    assert lake.read(LOG).isEmpty()


def test_earlier_versions_stay_readable(spark, lake):
    first_version_df = lake.store(ITEMS, items(spark, {1: "first"}))
    lake.store(ITEMS, items(spark, {1: "second"}))
    assert_rows_equal(first_version_df, [(1, "first")])
    assert_rows_equal(
        Lake(spark, str(lake.root)).snapshot(1).read(ITEMS), [(1, "first")]
    )


def test_expired_parts_exclude_retained_versions_and_open_transactions(spark, lake):
    with pytest.raises(OSError), lake.publishing() as aborted_txn:
        aborted_txn.append(LOG, items(spark, {0: "left over"}))
        raise OSError("stopped half way")
    for text in ("replaced", "still kept", "newest"):
        lake.store(LOG, items(spark, {1: text}))
    with lake.publishing() as txn:
        txn.append(LOG, items(spark, {2: "in progress"}))
        expired_paths = lake.expired_parts(keep_versions=2)
    assert_rows_equal(
        spark.read.parquet(*expired_paths), [(0, "left over"), (1, "replaced")]
    )


def test_concurrent_write_rejects_later_commit(spark, lake):
    with pytest.raises(ConcurrentWriteError), lake.publishing() as slow_txn:
        slow_txn.append(LOG, items(spark, {1: "slow"}))
        lake.store(LOG, items(spark, {1: "fast"}))
    assert_rows_equal(lake.read(LOG), [(1, "fast")])


def test_noop_transaction_publishes_no_version(lake):
    for _ in range(2):
        with lake.publishing() as txn:
            txn.create([ITEMS])
    assert lake.snapshot().version == 1


def test_high_water_mark_tracks_appends_and_survives_overwrite(spark, lake):
    high_water_marks = []
    for key in (9, 10, 2):
        with lake.publishing() as txn:
            high_water_marks.append(txn.greatest(LOG, "k"))
            txn.append(LOG, items(spark, {key: None}))
    lake.store(LOG, items(spark, {3: "all that a compaction kept"}))
    with lake.publishing() as txn:
        assert [*high_water_marks, txn.greatest(LOG, "k")] == [None, 9, 10, 10]


def test_upsert_rewrites_table_only_when_patches_reach_count_and_size_limits(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "MAX_PATCHES", 3)
    rng = random.Random(5)
    expected = {key: str(rng.random()) for key in range(3_000)}
    lake.store(ITEMS, items(spark, expected))
    (original_part,) = lake.snapshot().parts[ITEMS.name]
    layouts = []
    for batch_no, batch_size in enumerate([1, 1, 1, 1_500, 1]):
        changes = {key: str(rng.random()) for key in range(batch_size)} | {
            2_000 + batch_no: None,
            5_000 + batch_no: "new",
        }
        with lake.publishing() as txn:
            txn.upsert(ITEMS, items(spark, changes))
        expected |= changes
        assert_rows_equal(lake.read(ITEMS), expected.items())
        base_part, *patches = lake.snapshot().parts[ITEMS.name]
        layouts.append((base_part == original_part, len(patches)))
    assert layouts == [(True, 1), (True, 2), (True, 1), (True, 2), (False, 0)]


def test_bucket_count_scales_with_table_size(spark, lake, monkeypatch):
    values = {key: "old" for key in range(2_000)}
    lake.store(ITEMS, items(spark, values))
    (original_part,) = lake.snapshot().parts[ITEMS.name]
    monkeypatch.setattr(
        lake_module, "BUCKET_BYTES", original_part.size // (original_part.buckets * 3)
    )
    with lake.publishing() as txn:
        txn.upsert(ITEMS, items(spark, {7: "new"}))
    assert lake.snapshot().parts[ITEMS.name][-1].buckets == original_part.buckets * 4
    assert_rows_equal(lake.read(ITEMS), (values | {7: "new"}).items())


def test_initial_write_derives_bucket_count_from_source_size(spark, lake, monkeypatch):
    source_df = materialize(
        spark.range(2_000).selectExpr("id AS k", "sha1(string(id)) AS v"), "items"
    )
    monkeypatch.setattr(lake_module, "BUCKET_BYTES", 10_000)
    assert lake.store(ITEMS, source_df).count() == 2_000
    assert lake.snapshot().parts[ITEMS.name][0].buckets >= 8


def test_gigabyte_source_is_split_into_buckets_that_fit_task_memory(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "largest_source_bytes", lambda df: 1 << 30)
    assert_rows_equal(
        lake.store(ITEMS, items(spark, {1: "a", 2: None})), [(1, "a"), (2, None)]
    )
    assert lake.snapshot().parts[ITEMS.name][0].buckets >= 32


def test_move_between_tables_does_not_sort(spark, lake):
    stored_df = lake.store(LOG, items(spark, dict.fromkeys(range(100), "a")))
    with lake.publishing() as txn:
        retained_df, archived_df = txn.move(
            LOG, Table("shop.archive", LOG.types), stored_df, F.col("k") % 2 == 1
        )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and "Sort" not in write_plan
    assert_rows_equal(retained_df, [(key, "a") for key in range(0, 100, 2)])
    assert_rows_equal(archived_df, [(key, "a") for key in range(1, 100, 2)])


def test_union_of_bucketed_tables_is_grouped_correctly(spark, lake):
    first_df, second_df = (
        lake.store(ITEMS, items(spark, dict.fromkeys(range(50), text))) for text in "ab"
    )
    grouped_df = first_df.union(second_df).groupBy("k").agg(F.min("v"), F.max("v"))
    assert_rows_equal(grouped_df, [(key, "a", "b") for key in range(50)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(5), "numbers").inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
