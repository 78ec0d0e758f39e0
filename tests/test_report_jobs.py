"""Report listings, coverage and search against their SQL statements."""

import itertools

import pytest

from pricewell.plans import report_jobs as rj
from tests.oracle import check

CASES = [
    (rj.report_chunks, rj.REPORT_CHUNKS_SQL, ["report_id"], False),
    (rj.search_reports, rj.SEARCH_REPORTS_SQL, ["query", "rank"], False),
    (rj.supply_briefing, rj.SUPPLY_BRIEFING_SQL, ["chemical", "region", "month_start", "rank"], False),
    (rj.filtered_vector_search, rj.FILTERED_VECTOR_SEARCH_SQL, ["query_id", "rank"], False),
    (rj.vector_search, rj.VECTOR_SEARCH_SQL, ["query_id", "rank"], False),
    (rj.recent_reports, rj.RECENT_REPORTS_SQL, None, True),
    (rj.report_coverage, rj.REPORT_COVERAGE_SQL, None, True),
    (rj.pick_lists, rj.PICK_LISTS_SQL, ["list_name", "value"], False),
]


@pytest.mark.parametrize("job,sql,keys,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, keys, ordered):
    check(job(spark, sf_mid), sql, sf_mid, keys=keys, ordered=ordered)


@pytest.mark.parametrize("job,sql,keys,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, keys, ordered):
    check(job(spark, odd_dir), sql, odd_dir, keys=keys, ordered=ordered)


@pytest.mark.parametrize("job", [rj.search_reports, rj.supply_briefing], ids=lambda job: job.__name__)
def test_report_texts_are_not_broadcast(spark, sf_mid, job):
    found = job(spark, sf_mid)
    found.collect()
    # The line break that joins the parts of a text stands in the plan as it is.
    plan = found._jdf.queryExecution().executedPlan().toString().replace("(\n,", "(,").splitlines()
    assert any("report_content" in line for line in plan)
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            depth = line.index("BroadcastExchange")
            below = itertools.takewhile(lambda x: len(x) - len(x.lstrip(" :+-*")) > depth, plan[i + 1:])
            assert not any("report_content" in x for x in below)
