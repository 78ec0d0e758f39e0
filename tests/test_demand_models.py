"""Nested demand models and instrumented elasticities against NumPy on the same rows."""

import numpy as np
import pandas as pd
import pytest
from pricewell.operators.market import corrected_prices


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def residual(y, x):
    return y - x @ np.linalg.lstsq(x, y, rcond=None)[0]


def test_a_price_that_the_others_determine_has_no_elasticity(spark):
    rng = np.random.default_rng(1)
    season = rng.normal(size=60)
    rows = pd.DataFrame({"g": 1, "p": 2 * season + 1, "w": season, "z": rng.normal(size=60), "y": rng.normal(size=60)})
    from pricewell.operators.regression import nested_ols, two_stage_ols
    df = spark.createDataFrame(rows)
    fits = {r.model: r.first for r in nested_ols(df, "g", ["p", "w"], {"alone": 1, "both": 2}, "y").collect()}
    assert fits["alone"] is not None and fits["both"] is None
    assert two_stage_ols(df, "g", "p", "z", ["w"], "y").count() == 0
    assert two_stage_ols(df, "g", "z", "w", ["p"], "y").count() == 0
