"""Market series jobs against their SQL statements."""

import pytest

from pricewell.plans import market_jobs as mj
from tests.oracle import check

CASES = [
    (mj.market_index_result, mj.MARKET_INDEX_RESULT_SQL, ["index_code", "price_date"], False),
    (mj.market_trends, mj.MARKET_TRENDS_SQL, ["index_code", "price_date"], False),
    (mj.feedstock_alerts, mj.FEEDSTOCK_ALERTS_SQL, ["index_code"], False),
    (mj.unified_price_series, mj.UNIFIED_PRICE_SERIES_SQL, ["record_id"], False),
    (mj.select_series, mj.SELECT_SERIES_SQL, ["series_code", "price_date"], False),
    (mj.monthly_indicators, mj.MONTHLY_INDICATORS_SQL, ["month_date"], False),
    (mj.indicator_yoy, mj.INDICATOR_YOY_SQL, ["index_code", "price_date"], False),
    (mj.indicator_spreads, mj.INDICATOR_SPREADS_SQL, ["month_date"], False),
    (mj.driver_momentum, mj.DRIVER_MOMENTUM_SQL, ["index_code"], False),
    (mj.margins_with_market, mj.MARGINS_WITH_MARKET_SQL, ["order_id", "order_line_id"], False),
    (mj.enriched_margin_summary, mj.ENRICHED_MARGIN_SUMMARY_SQL, None, True),
    (mj.demand_driver_lags, mj.DEMAND_DRIVER_LAGS_SQL, ["week_start"], False),
    (mj.merge_price_sources, mj.MERGE_PRICE_SOURCES_SQL, ["index_code", "price_date"], False),
]


@pytest.mark.parametrize("job,sql,keys,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, keys, ordered):
    check(job(spark, sf_mid), sql, sf_mid, keys=keys, ordered=ordered)


def test_recent_index_prices(spark, sf_mid):
    check(mj.recent_index_prices(spark, sf_mid), mj.RECENT_INDEX_PRICES_SQL, sf_mid, ordered=True)
