"""Merging extracts of order lines into the stored months, on made-up lines."""

import datetime as dt

import pytest

from pricewell.operators.orders import clean_order_lines
from pricewell.sources.line_store import merge_lines, read_lines
from pricewell.sources.schemas import DDL, column_names

LINES = DDL["erp_order_line"]


def line(order, day, loaded, quantity=1.0):
    made = dict.fromkeys(column_names("erp_order_line")) | {"order_id": order, "order_line_id": 1, "quantity_mt": quantity, "customer_id": "C1", "product_id": "P1"}
    return made | {"order_date": day and dt.date.fromisoformat(day), "load_timestamp": loaded and dt.datetime(2025, 4, loaded)}


@pytest.fixture
def merged(spark, tmp_path):
    everything = []

    def merge(*lines):
        everything.extend(lines)
        result = merge_lines(spark, str(tmp_path), spark.createDataFrame(list(lines), LINES))
        stored = clean_order_lines(read_lines(spark, str(tmp_path)).drop("order_month"))
        full = clean_order_lines(spark.createDataFrame(everything or [], LINES))
        assert sorted(stored.collect()) == sorted(full.collect())
        return {str(r.month_start)[:7]: tuple(r)[1:] for r in result.collect()}
    return merge


def test_corrections_moves_and_late_lines(merged):
    assert merged(line("A", "2025-01-05", None), line("B", "2025-01-06", 2), line("B", "2025-01-06", 2),
                  line("C", "2025-02-01", 3), line("D", "2025-03-01", 3)) == {
        "2025-01": (0, 2, 0, 0, 2, True), "2025-02": (0, 1, 0, 0, 1, True), "2025-03": (0, 1, 0, 0, 1, True)}
    # A changes, C moves to January and leaves February empty, E is new, and B's row is older than the stored one.
    later = [line("A", "2025-01-05", 5, 9.0), line("C", "2025-01-09", 5), line("E", "2025-04-01", 5), line("B", "2025-01-07", 1)]
    assert merged(*later) == {"2025-01": (2, 1, 0, 2, 3, True), "2025-02": (1, 0, 1, 0, 0, True),
                              "2025-03": (1, 0, 0, 0, 1, False), "2025-04": (0, 1, 0, 0, 1, True)}
    again = merged(*later)
    assert again["2025-01"] == (3, 0, 0, 3, 3, True) and again["2025-03"] == (1, 0, 0, 0, 1, False) and "2025-02" not in again


def test_empty_extract_changes_nothing(merged):
    assert merged() == {}
    merged(line("A", "2025-01-05", 1))
    assert merged() == {"2025-01": (1, 0, 0, 0, 1, False)}


def test_unchanged_months_keep_their_files(spark, tmp_path, merged):
    merged(line("A", "2025-01-05", 1), line("B", "2025-02-05", 1))
    before = read_lines(spark, str(tmp_path))
    merged(line("B", "2025-02-05", 2, 5.0))
    after = read_lines(spark, str(tmp_path))
    kept = {f for f in before.inputFiles() if "2025-01" in f}
    assert kept <= set(after.inputFiles()) and len(set(before.inputFiles()) - set(after.inputFiles())) == 1
    assert {r.quantity_mt for r in before.collect()} == {1.0}  # a reader that started before the merge
    assert set(after.where("order_month = DATE '2025-01-01'").inputFiles()) >= kept
