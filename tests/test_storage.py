import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from labor_signals.concurrency import Step, run_steps, run_concurrently
from labor_signals.operators import incremental
from labor_signals.operators.incremental import (
    UpsertTable,
    enrich_new,
    insert_new,
    filter_new_rows,
)
from labor_signals.sources.tables import HEADLINES
from labor_signals.storage import folders
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_df,
    make_headline,
    collect_sorted_rows,
    make_table_df,
    write_data_dir,
)


def make_key_value_df(spark, *rows):
    return make_df(spark, "k string, v int", rows)


def test_appends_accumulate_until_table_is_replaced(spark, warehouse):
    assert not warehouse.exists("t")
    assert (
        warehouse.append("t", make_key_value_df(spark, ("a", 1), ("b", 2))).count == 2
    )
    warehouse.append("t", make_key_value_df(spark, ("c", 3)))
    snapshot = warehouse.read("t")
    warehouse.replace("t", snapshot.filter("v > 1"))
    warehouse.append("t", make_key_value_df(spark, ("d", 4)))
    assert collect_sorted_rows(warehouse.read("t"), "v") == [(2,), (3,), (4,)]
    assert collect_sorted_rows(snapshot, "v") == [(1,), (2,), (3,)]
    assert warehouse.version("t") == 4
    assert collect_sorted_rows(warehouse.read_since("t", 3), "v") == [(4,)]
    assert warehouse.read_since("t", 4).isEmpty()
    assert len(warehouse.obsolete_folders("t")) == 2


def test_commit_metadata_is_persisted_and_survives_compaction(spark, warehouse):
    assert warehouse.last_note("t") == {}
    warehouse.append("t", make_key_value_df(spark, ("a", 1)), note={"through": "é"})
    warehouse.compact("t")
    assert Warehouse(spark, warehouse.root).last_note("t") == {"through": "é"}


def test_appends_are_merged_in_tiers(spark, warehouse, monkeypatch):
    monkeypatch.setattr("labor_signals.storage.warehouse.MERGE_FANOUT", 3)
    base = warehouse.replace("t", spark.range(1, numPartitions=1))
    for i in range(1, 13):
        warehouse.append("t", spark.range(i, i + 1, 1, 1), {"through": i})
        warehouse.merge_appends("t")
        assert len(warehouse.folders("t")) <= 5
    assert warehouse.folders("t")[0] == base.path and warehouse.last_note("t") == {
        "through": 12
    }
    assert sorted(collect_sorted_rows(warehouse.read("t"))) == [(i,) for i in range(13)]
    assert len(warehouse.obsolete_folders("t")) == warehouse.version("t") - 3


def test_reading_missing_table_raises_with_table_name(warehouse):
    with pytest.raises(LookupError, match="no table absent"):
        warehouse.read("absent")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.append("t", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(InterruptedError), warehouse.new_folder(
        "t", replace=True
    ) as path:
        make_key_value_df(spark, ("b", 2)).write.parquet(path)
        raise InterruptedError
    assert_rows_equal(Warehouse(spark, warehouse.root).read("t"), [("a", 1)])


def test_append_and_compaction_do_not_modify_seed_files(spark, tmp_path):
    seed_dir = write_data_dir(
        tmp_path / "seed", raw_news_headlines=[make_headline(1, "old")]
    )
    seed_files = {path: path.read_bytes() for path in Path(seed_dir).iterdir()}
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)
    warehouse.append(
        HEADLINES.name, make_table_df(spark, HEADLINES, [make_headline(2, "new")])
    )
    warehouse.compact(HEADLINES.name)
    assert len(warehouse.folders(HEADLINES.name)) == 1
    assert collect_sorted_rows(warehouse.read(HEADLINES.name), "full_text") == [
        ("new",),
        ("old",),
    ]
    assert {path: path.read_bytes() for path in Path(seed_dir).iterdir()} == seed_files


def test_warehouse_persists_seed_directory(spark, tmp_path):
    seed_dir = write_data_dir(
        tmp_path / "seed", raw_news_headlines=[make_headline(1, "old")]
    )
    root = Warehouse.scratch(spark, seed_dir).root
    assert Warehouse(spark, root).read(HEADLINES.name).count() == 1
    with pytest.raises(ValueError, match="was not seeded from elsewhere"):
        Warehouse(spark, root, "elsewhere")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized = folders.materialize(spark.range(3), "numbers")
    assert materialized.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert materialized.count == materialized.read().count() == 3


def test_broadcast_check_uses_uncompressed_size(spark, monkeypatch):
    monkeypatch.setattr(folders, "BROADCAST_MAX_BYTES", 100_000)
    for length, is_broadcastable in ((10, True), (1000, False)):
        df = spark.range(0, 100, 1, 1).selectExpr(
            f"array_repeat(('x', 0), {length}) as xs"
        )
        materialized = folders.materialize(df, "packed")
        assert (
            folders.Folder(spark, materialized.path).size() < 100_000
            and materialized.is_small() == is_broadcastable
        )


@pytest.mark.parametrize(
    ("is_large", "broadcast_rows"), [(False, 100), (True, 100), (True, 2), (True, 0)]
)
def test_filter_new_rows_is_consistent_across_join_strategies(
    spark, monkeypatch, is_large, broadcast_rows
):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", broadcast_rows)
    batch = make_key_value_df(spark, ("a", 1), ("b", 2), ("A", 3), ("c", 4), (None, 5))
    stored = make_key_value_df(
        spark, ("a", 9), ("a", 9), (None, 9), ("c", None), ("z", 9)
    )
    assert_rows_equal(
        filter_new_rows(batch, stored, ["k"], is_large), [("b", 2), ("A", 3)]
    )
    new_rows = filter_new_rows(batch, stored.filter("k is not null"), ["k"], is_large)
    assert_rows_equal(new_rows, [("b", 2), ("A", 3), (None, 5)])


@pytest.mark.parametrize("large_table_bytes", [0, 2**30])
def test_insert_new_does_not_update_existing_rows(
    spark, warehouse, monkeypatch, large_table_bytes
):
    monkeypatch.setattr(incremental, "LARGE_TABLE_BYTES", large_table_bytes)
    assert (
        insert_new(warehouse, "t", make_key_value_df(spark, ("a", None)), ["k"]).count
        == 1
    )
    batch = make_key_value_df(spark, ("a", 1), ("b", 2))
    assert [insert_new(warehouse, "t", batch, ["k"]).count for _ in range(2)] == [1, 0]
    assert_rows_equal(warehouse.read("t"), [("a", None), ("b", 2)])


def test_enrich_new_evolves_schema_without_backfill(spark, warehouse):
    enrich_new(
        warehouse,
        "t",
        make_key_value_df(spark, ("a", 1)),
        ["k"],
        lambda df: df.withColumn("old", F.lit(0)),
    )
    source = make_key_value_df(spark, ("a", 5), ("b", 2))
    enrich_new(
        warehouse, "t", source, ["k"], lambda df: df.withColumn("new", F.col("v") * 10)
    )
    assert warehouse.read("t").columns == ["k", "v", "new"]
    assert_rows_equal(warehouse.read("t"), [("a", 1, None), ("b", 2, 20)])


def test_schema_evolution_does_not_rewrite_files_or_restore_dropped_values(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("labor_signals.storage.warehouse.MERGE_FANOUT", 2)
    projections = {
        "a": "v",
        "b": "v, 7 as w",
        "c": "8 as w",
        **dict.fromkeys("def", "9L as w, v"),
    }
    written_paths = [
        enrich_new(
            warehouse,
            "t",
            make_key_value_df(spark, (key, 1)),
            ["k"],
            lambda df: df.selectExpr("k", *columns.split(",")),
        ).path
        for key, columns in projections.items()
    ]
    assert warehouse.folders("t")[:-1] == written_paths[:4]
    expected = [
        ("a", None, None),
        ("b", 7, None),
        ("c", 8, None),
        *((k, 9, 1) for k in "def"),
    ]
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.read("t").dtypes == [("k", "string"), ("w", "bigint"), ("v", "int")]
    assert_rows_equal(reopened.read("t"), expected)
    assert_rows_equal(reopened.read_since("t", 1), expected[1:])
    assert_rows_equal(reopened.compact("t").read(), expected)


def test_upserts_keep_latest_record_across_compactions(spark, warehouse):
    table = UpsertTable(warehouse, "t", ["k"], compact_every=2)
    table.upsert(make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)))
    table.upsert(make_key_value_df(spark, ("a", 2)))
    table.upsert(make_key_value_df(spark, ("b", None)))
    table.upsert(make_key_value_df(spark, ("a", 0), ("d", 4)))
    assert len(warehouse.folders("t")) == 2
    assert_rows_equal(table.read(), [("a", 0), ("b", None), ("c", 1), ("d", 4)])


def test_independent_steps_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]


def test_failed_step_skips_only_downstream_steps(spark):
    executed = []
    steps = {
        "broken": Step(lambda: 1 / 0),
        "dependent": Step(lambda: executed.append("dependent"), after=["broken"]),
        "independent": Step(lambda: executed.append("independent")),
    }
    with pytest.raises(ZeroDivisionError):
        run_steps(spark, steps)
    assert executed == ["independent"]
