import pytest

from labor_signals.operators import incremental
from labor_signals.operators.incremental import insert_new, filter_not_in_table
from labor_signals.operators.key_index import KeyIndex
from labor_signals.storage.folders import materialize
from tests.support import assert_rows_equal, make_df


def ids(spark, start, stop):
    return spark.range(start, stop, 1, 4).selectExpr("md5(string(id)) as k")


def make_key_index(warehouse, *key_columns):
    return KeyIndex(warehouse, "t", warehouse.read("t").select(*key_columns).schema)


@pytest.mark.parametrize(("size", "share"), [(20_000, 0.15), (200_000, 0.05)])
def test_small_batch_scans_smaller_fraction_of_keys_as_table_grows(
    spark, warehouse, size, share
):
    warehouse.append("t", ids(spark, 0, size))
    index = make_key_index(warehouse, "k")
    index.update()
    batch_df = ids(spark, size - 3, size + 1_000)
    assert (
        3 <= index.keys_to_check(materialize(batch_df, "batch")).count() < share * size
    )
    new_keys_df = filter_not_in_table(warehouse, "t", batch_df, ["k"])
    assert not any(f"{warehouse.root}/t/" in file for file in new_keys_df.inputFiles())
    assert_rows_equal(new_keys_df, ids(spark, size, size + 1_000))
    assert filter_not_in_table(warehouse, "t", ids(spark, 5, 7), ["k"]).isEmpty()


def test_insert_is_null_safe_and_idempotent_across_segment_merges(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(incremental, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr("labor_signals.storage.warehouse.MERGE_FANOUT", 2)
    keys = [(None, None), ("a", None), (None, "a"), ("a", "a"), ("", "a"), ("A", "a")]
    inserted_counts = [
        insert_new(
            warehouse, "t", make_df(spark, "k string, j string", keys[:n]), ["k", "j"]
        ).count
        for n in (2, 3, 6, 6)
    ]
    assert (
        inserted_counts == [2, 1, 3, 0] and make_key_index(warehouse, "k", "j").exists()
    )
    assert_rows_equal(warehouse.read("t"), keys)


def test_lookup_detects_writes_that_bypass_index(spark, warehouse):
    def find_new_keys():
        return filter_not_in_table(
            warehouse, "t", ids(spark, 0, 30), ["k"], read_only=True
        )

    warehouse.append("t", ids(spark, 0, 10))
    make_key_index(warehouse, "k").update()
    warehouse.append("t", ids(spark, 10, 20))
    assert_rows_equal(find_new_keys(), ids(spark, 20, 30))
    warehouse.replace("t", ids(spark, 5, 30))
    assert not make_key_index(warehouse, "k").exists()
    assert_rows_equal(find_new_keys(), ids(spark, 0, 5))
    make_key_index(warehouse, "k").update()
    assert_rows_equal(find_new_keys(), ids(spark, 0, 5))


@pytest.mark.parametrize("first", [0, 90, 100])
def test_bulk_load_finds_new_keys_without_building_index(
    spark, warehouse, monkeypatch, first
):
    monkeypatch.setattr(incremental, "LARGE_TABLE_BYTES", 0)
    warehouse.append("t", ids(spark, 0, 100))
    monkeypatch.setattr(incremental, "SMALL_BATCH_KEYS", 10)
    new_keys_df = filter_not_in_table(
        warehouse, "t", ids(spark, first, first + 110), ["k"]
    )
    assert_rows_equal(new_keys_df, ids(spark, 100, first + 110))
    assert not make_key_index(warehouse, "k").exists()
