from collections import Counter
from datetime import date, datetime

import pytest

from labor_signals.operators import joins
from labor_signals.plans import queries
from labor_signals.plans.repair import quarantine_table_name, repair_table
from labor_signals.sources.tables import FRED
from labor_signals.storage import folders
from labor_signals.storage.warehouse import Warehouse
from tests.support import collect_sorted_rows, make_table_df

DAY = date(2024, 1, 1)
EARLY = datetime(2025, 1, 1)
LATE = datetime(2026, 1, 1)
NAN = float("nan")
ROWS = [
    (("sound", DAY, 1.0, LATE), None),
    (("copied", DAY, None, EARLY), None),
    (("copied", DAY, None, EARLY), "copy"),
    (("copied", DAY, None, LATE), "reloaded"),
    (("same", DAY, NAN, EARLY), None),
    (("same", DAY, NAN, LATE), "reloaded"),
    (("revised", DAY, None, EARLY), None),
    *[(("revised", DAY, 2.0, LATE), "reloaded")] * 9,
    *[(("undated", None, 1.0, EARLY), "null_key")] * 2,
]


def make_series_df(spark, rows):
    return make_table_df(spark, FRED, [dict(zip(FRED.types, row)) for row, _ in rows])


def rows_match(actual_df, expected):
    return Counter(map(repr, collect_sorted_rows(actual_df))) == Counter(
        map(repr, expected)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_interrupted_repair_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "SHARD_ROWS", 3)
    warehouse.append(FRED.name, make_series_df(spark, ROWS[:-1]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "replace", lambda *_: 1 / 0)
        repair_table(warehouse, FRED)
    warehouse.append(FRED.name, make_series_df(spark, ROWS[-1:]))

    assert collect_sorted_rows(repair_table(warehouse, FRED)) == [(18, 2, 1, 11, 1, 4)]
    assert rows_match(
        warehouse.read(FRED.name), [row for row, reason in ROWS if not reason]
    )
    quarantined_rows = [(*row, reason) for row, reason in ROWS if reason]
    assert rows_match(
        warehouse.read(quarantine_table_name(FRED.name)), quarantined_rows
    )

    versions = [
        warehouse.version(name)
        for name in (FRED.name, quarantine_table_name(FRED.name))
    ]
    assert collect_sorted_rows(repair_table(warehouse, FRED)) == [(4, 0, 0, 0, 0, 4)]
    assert versions == [
        warehouse.version(name)
        for name in (FRED.name, quarantine_table_name(FRED.name))
    ]
