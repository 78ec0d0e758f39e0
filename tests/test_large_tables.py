"""Order lines are shuffled no more than needed, and grouped in the memory of a task."""

import pytest
from pricewell.operators import orders
from pricewell.operators.relational import dealt
from pricewell.plans import margin_jobs
from pricewell.sources.schemas import schema


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_tables(spark):
    """Joins as where every table is too large to broadcast by its size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("most", [0, orders.MOST_REPEATED])
def test_only_repeated_lines_are_compared(spark, monkeypatch, most):
    monkeypatch.setattr(orders, "MOST_REPEATED", most)
    # Made up: order, line, tonnes and day of the load.
    made = [("a", 1, 1.0, 1), ("a", 2, 2.0, 1), ("a", 2, 3.0, 2), ("b", 1, 4.0, 1), ("b", 1, 4.0, 1),
            (None, 1, 5.0, 2), (None, 1, 6.0, 1), ("c", None, 7.0, None)]
    names = schema("erp_order_line").fieldNames()
    raw = spark.createDataFrame(
        [tuple({"order_id": o, "order_line_id": n, "quantity_mt": q}.get(c) for c in names) + (d,) for o, n, q, d in made],
        schema("erp_order_line").add("day", "integer"))
    raw = raw.selectExpr(*[c for c in names if c != "load_timestamp"],
                         "CAST(make_date(2024, 1, day) AS timestamp_ntz) AS load_timestamp")
    clean = orders.clean_order_lines(raw)
    assert sorted(r.quantity_mt for r in clean.collect()) == [1.0, 3.0, 4.0, 5.0, 7.0]
    assert ("LeftAnti" in plan_of(clean)) == (most > 0)


def test_rows_are_dealt_to_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr("pricewell.operators.relational.ROWS_PER_TASK", 10)
    assert dealt(spark.range(1_000), "id").rdd.getNumPartitions() == 101


@pytest.mark.parametrize("job", [margin_jobs.margin_by_segment, margin_jobs.margin_summary, margin_jobs.daily_sales],
                         ids=lambda job: job.__name__)
def test_distinct_orders_are_counted_where_they_were_dealt(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "REPARTITION_BY_NUM" in plan and "Expand" not in plan
