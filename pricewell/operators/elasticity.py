"""Own- and cross-price elasticities from log-log regressions.

Own-price fits run per product on the training rows; cross-price fits run
per demand family on a monthly panel where every family has a value. Both
go through :func:`pricewell.operators.regression.grouped_ols`, so only
per-group moment rows reach Python. Controls are prepared per product with
grouped aggregates joined back, not with per-group pandas code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import clip_log, elasticity_class, first_match, pricing_strategy
from pricewell.functions.columns import significance_stars
from pricewell.functions.stats import chi2_p_value, f_p_value
from pricewell.operators.regression import fit_summary, fitted, grouped_ols, nested_ols, two_stage_ols

CONTROLS = (("fuel_cpi", "cpi_z"), ("indust_prod", "ip_z"))
MONTHS = tuple(range(1, 13))
OWN_X = ["ln_price", "cpi_z", "ip_z", *[f"m{k}" for k in MONTHS]]
OWN_FEATURES = ["ln_price", "fuel_cpi", "indust_prod", "month"]
MIN_OWN_ROWS = 30

OWN_COLUMNS = [
    "product_id", "own_elasticity", "own_elasticity_se", "own_elasticity_tstat",
    "own_elasticity_pvalue", "ci_low", "ci_high", "cpi_coefficient", "ip_coefficient",
    "n_observations", "r_squared", "adj_r_squared", "rmse", "aic", "training_start_date",
    "training_end_date",
]
CROSS_COLUMNS = [
    "demand_family", "price_family", "elasticity", "std_error", "t_statistic", "p_value",
    "is_own_price", "is_significant", "relationship_type", "n_observations",
]


def own_design(training: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Regressors of the own-price model per training row.

    Per product, a control is kept when over half its values are present;
    nulls are filled with the product's mean and the filled column is
    standardized (sample deviation). Filling with the mean leaves the mean
    unchanged and adds nothing to the squared deviations, so one aggregate
    of count, mean and population variance gives the filled column's
    deviation. A dropped or constant control becomes 0 on every row and so
    drops out of the fit. The lowest month seen in a product is the base
    month and gets no dummy. Columns in ``also`` are kept as they are.
    """
    aggs = [F.count(F.lit(1)).alias("_rows"), F.min("month").alias("_m0"),
            F.min("order_date").alias("training_start_date"),
            F.max("order_date").alias("training_end_date")]
    for src, _ in CONTROLS:
        aggs += [F.count(src).alias(f"_c_{src}"), F.avg(src).alias(f"_mu_{src}"),
                 F.var_pop(src).alias(f"_v_{src}")]
    stats = training.groupBy("product_id").agg(*aggs)
    for src, _ in CONTROLS:
        sd = F.sqrt(F.col(f"_v_{src}") * F.col(f"_c_{src}") / (F.col("_rows") - 1))
        keep = (F.col(f"_c_{src}") > 0.5 * F.col("_rows")) & (F.col("_rows") > 1) & (sd > 0)
        stats = stats.withColumn(f"_sd_{src}", F.when(keep, sd))
    rows = training.select("product_id", "order_date", "month", "ln_price", "ln_quantity",
                           *[src for src, _ in CONTROLS], *also)
    # One row of statistics per product.
    j = rows.join(stats, "product_id")
    cols = [F.col("product_id"), F.col("ln_quantity"), F.col("ln_price"),
            F.col("training_start_date"), F.col("training_end_date"), *map(F.col, also)]
    for src, z in CONTROLS:
        mu, sd = F.col(f"_mu_{src}"), F.col(f"_sd_{src}")
        zval = (F.coalesce(F.col(src), mu) - mu) / sd
        cols.append(F.when(sd.isNotNull(), zval).otherwise(F.lit(0.0)).alias(z))
    for k in MONTHS:
        cols.append(F.when((F.col("month") == k) & (F.col("_m0") != k), F.lit(1.0))
                    .otherwise(F.lit(0.0)).alias(f"m{k}"))
    return j.select(*cols)


def own_fits(design: DataFrame, min_rows: int = MIN_OWN_ROWS) -> DataFrame:
    """Raw fit rows per product: coefficients, errors and sums of squares."""
    spans = design.groupBy("product_id").agg(
        F.min("training_start_date").alias("training_start_date"),
        F.max("training_end_date").alias("training_end_date"))
    fits = grouped_ols(design, ["product_id"], OWN_X, "ln_quantity", min_rows)
    return fits.join(spans, "product_id")


def own_elasticity(fits: DataFrame) -> DataFrame:
    """The own-price result table from :func:`own_fits`."""
    s = fit_summary(F.col("n"), F.col("rank"), F.col("ssr"), F.col("sst"))
    b, se = F.col("coef")[0], F.col("se")[0]
    return fits.select(
        "product_id", b.alias("own_elasticity"), se.alias("own_elasticity_se"),
        F.col("tstat")[0].alias("own_elasticity_tstat"),
        F.col("pvalue")[0].alias("own_elasticity_pvalue"),
        (b - F.col("t_crit") * se).alias("ci_low"), (b + F.col("t_crit") * se).alias("ci_high"),
        F.col("coef")[1].alias("cpi_coefficient"), F.col("coef")[2].alias("ip_coefficient"),
        F.col("n").alias("n_observations"), s["r_squared"].alias("r_squared"),
        s["adj_r_squared"].alias("adj_r_squared"), s["rmse"].alias("rmse"),
        s["aic"].alias("aic"), "training_start_date", "training_end_date")


def own_inference(fits: DataFrame) -> DataFrame:
    """Overall F test and information criteria of each own-price fit."""
    s = fit_summary(F.col("n"), F.col("rank"), F.col("ssr"), F.col("sst"))
    d1 = (F.col("rank") - 1).cast("double")
    d2 = (F.col("n") - F.col("rank")).cast("double")
    f_stat = F.when((d1 > 0) & (d2 > 0) & (F.col("ssr") > 0),
                    ((F.col("sst") - F.col("ssr")) / d1) / (F.col("ssr") / d2))
    return fits.select("product_id", f_stat.alias("f_stat"),
                       F.when(f_stat.isNotNull(), f_p_value(f_stat, d1, d2)).alias("f_pvalue"),
                       s["loglik"].alias("log_likelihood"), s["aic"].alias("aic"),
                       s["bic"].alias("bic"))


# Demand models from the simplest to the fullest, and how many of the regressors each has.
DEMAND_MODELS = {"PRICE": 1, "CONTROLS": 1 + len(CONTROLS), "SEASONAL": len(OWN_X)}


def compare_demand_models(design: DataFrame, min_rows: int = MIN_OWN_ROWS) -> DataFrame:
    """Fit statistics of three nested own-price models per product, and which has the smallest BIC."""
    fits = nested_ols(design, "product_id", OWN_X, DEMAND_MODELS, "ln_quantity", min_rows)
    s = fit_summary(F.col("n"), F.col("rank"), F.col("ssr"), F.col("sst"))
    order = F.array_position(F.array(*[F.lit(m) for m in DEMAND_MODELS]), F.col("model"))
    w = Window.partitionBy("product_id").orderBy(s["bic"].asc_nulls_last(), order)  # three rows per product
    return fits.select(
        "product_id", F.col("model").alias("specification"), F.col("n").alias("n_observations"), F.col("rank").alias("k"),
        F.col("first").alias("elasticity"), s["r_squared"].alias("r_squared"), "f_statistic", "f_pvalue", s["bic"].alias("bic"),
        ((F.row_number().over(w) == 1) & s["bic"].isNotNull()).alias("is_best"))


def feedstock_instrument(mapping: DataFrame, corrected: DataFrame, last: Column) -> DataFrame:
    """Mean log price of each product's feedstocks on every day until ``last``.

    Each index keeps its price until the next one. Prices that aren't positive
    are left out of the mean. One row per product and day.
    """
    w = Window.partitionBy("index_code").orderBy("price_date")
    until = F.coalesce(F.date_sub(F.lead("price_date").over(w), 1), F.greatest(last, F.col("price_date")))
    daily = (corrected.select("index_code", "price_value", "price_date", until.alias("_until"))
             .select("index_code", F.when(F.col("price_value") > 0, F.log("price_value")).alias("_ln"),
                     F.explode(F.sequence("price_date", "_until")).alias("order_date")))
    return (mapping.select("product_id", F.col("feedstock_index_code").alias("index_code")).distinct()
            .join(daily, "index_code").groupBy("product_id", "order_date").agg(F.avg("_ln").alias("ln_feedstock")))


def instrumented_elasticity(training: DataFrame, instrument: DataFrame, min_rows: int = MIN_OWN_ROWS) -> DataFrame:
    """Own-price elasticity corrected for prices that follow demand.

    Feedstock prices move selling prices but not demand, so they serve as
    instrument. The Hausman statistic tells whether the correction matters.
    """
    known = training.join(instrument.where("ln_feedstock IS NOT NULL"), ["product_id", "order_date"])
    fits = two_stage_ols(own_design(known, ["ln_feedstock"]), "product_id", "ln_price", "ln_feedstock", OWN_X[1:], "ln_quantity", min_rows)
    gap = F.pow("iv_error", F.lit(2)) - F.pow("ols_error", F.lit(2))
    hausman = F.when(gap > 0, F.pow(F.col("iv") - F.col("ols"), 2) / gap)
    return fits.select(
        "product_id", F.col("n").alias("n_observations"), F.col("iv").alias("iv_elasticity"), F.col("iv_error").alias("std_error"),
        F.col("ols").alias("ols_elasticity"), "first_stage_f", (F.col("first_stage_f") <= 10).alias("is_weak"),
        hausman.alias("hausman_stat"), F.when(hausman.isNotNull(), chi2_p_value(hausman, F.lit(1.0))).alias("hausman_pvalue"))


def breusch_pagan(design: DataFrame, fits: DataFrame) -> DataFrame:
    """Regress each product's squared residuals on its regressors: LM = n R^2.

    The coefficients (one row per product) are joined back to the rows;
    the auxiliary regression is a second moment aggregation.
    """
    coefs = fits.select("product_id", "intercept", "coef")
    resid = (design.join(coefs, "product_id")
             .withColumn("_u", F.pow(F.col("ln_quantity")
                                     - fitted(F.col("intercept"), F.col("coef"), OWN_X), 2)))
    aux = grouped_ols(resid, ["product_id"], OWN_X, "_u")
    r2 = F.when(F.col("sst") > 0, 1 - F.col("ssr") / F.col("sst")).otherwise(F.lit(0.0))
    lm = F.col("n") * r2
    dof = (F.col("rank") - 1).cast("bigint")
    p = F.when(dof > 0, chi2_p_value(lm, dof.cast("double")))
    return aux.select("product_id", lm.alias("lm_stat"), dof.alias("df"), p.alias("p_value"),
                      (p >= 0.05).alias("is_homoskedastic"))


def classify_elasticity(own: DataFrame) -> DataFrame:
    e = F.col("own_elasticity")
    w = Window.orderBy(F.abs(e).desc_nulls_last(), F.col("product_id"))
    # One row per product: the unpartitioned rank runs over the catalog, not the orders.
    return own.select(
        "product_id", "own_elasticity", elasticity_class(e).alias("elasticity_class"),
        pricing_strategy(e).alias("strategy"),
        significance_stars("own_elasticity_pvalue").alias("stars"),
        F.row_number().over(w).alias("abs_rank"))


def model_diagnostics(own: DataFrame, bp: DataFrame) -> DataFrame:
    j = own.join(bp.select("product_id", F.col("p_value").alias("_bp_p")), "product_id", "left")
    e = F.col("own_elasticity")
    return j.agg(
        F.count(F.lit(1)).alias("fit_count"),
        F.count_if(e < 0).cast("bigint").alias("negative_count"),
        F.count_if(e > 0).cast("bigint").alias("positive_count"),
        F.count_if(F.col("own_elasticity_pvalue") < 0.05).cast("bigint").alias("significant_count"),
        F.count_if(F.col("_bp_p") >= 0.05).cast("bigint").alias("homoskedastic_count"),
        F.min(e).alias("min_elasticity"), F.max(e).alias("max_elasticity"),
        F.avg("r_squared").alias("mean_r_squared"),
        F.percentile("r_squared", 0.5).alias("median_r_squared"))


def model_metadata(own: DataFrame, features: Sequence[str] = OWN_FEATURES) -> DataFrame:
    return own.agg(
        F.min("training_start_date").alias("training_start"),
        F.max("training_end_date").alias("training_end"),
        F.count(F.lit(1)).alias("product_count"),
        F.sum("n_observations").cast("bigint").alias("row_count"),
        F.avg("r_squared").alias("mean_r_squared"), F.avg("rmse").alias("mean_rmse"),
        F.array(*[F.lit(f) for f in features]).alias("features"))


def regional_elasticity(training: DataFrame, min_rows: int = 30) -> DataFrame:
    """Simple log-log slope per product and region, from regr_* aggregates."""
    from pricewell.functions.stats import t_p_value
    y, x = F.col("ln_quantity"), F.col("ln_price")
    m = training.groupBy("product_id", "sales_region").agg(
        F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("b"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"))
    m = m.filter((F.col("n") >= min_rows) & (F.col("sxx") > 0))
    ssr = F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0))
    se = F.sqrt(ssr / (F.col("n") - 2) / F.col("sxx"))
    r2 = F.when(F.col("syy") > 0, 1 - ssr / F.col("syy"))
    t = F.col("b") / F.col("_se")
    return (m.withColumn("_se", se)
            .select("product_id", "sales_region", F.col("b").alias("elasticity"),
                    F.col("_se").alias("std_error"),
                    F.when(F.col("_se") > 0, t_p_value(t, (F.col("n") - 2).cast("double")))
                    .when(F.col("_se") == 0, F.lit(0.0)).alias("p_value"),
                    r2.alias("r_squared"), F.col("n").cast("bigint").alias("n"),
                    elasticity_class(F.col("b")).alias("elasticity_class")))


def monthly_family_panel(training: DataFrame, floor: float = 0.01) -> DataFrame:
    """Per calendar month, region and family: clipped logs of summed quantity and mean price."""
    return (training.groupBy(F.trunc("order_date", "month").alias("month"), "sales_region",
                             "product_family")
            .agg(F.sum("quantity").alias("_q"), F.avg("avg_price").alias("_p"),
                 F.avg("fuel_cpi").alias("fuel_cpi"))
            .select("month", "sales_region", "product_family",
                    clip_log("_q", floor).alias("ln_q"), clip_log("_p", floor).alias("ln_p"),
                    "fuel_cpi"))


def product_families(panel: DataFrame) -> list[str]:
    """All product families of the panel in ascending order.

    An empty panel has one nameless family, so that the steps after it keep
    their columns.
    """
    rows = panel.select("product_family").where("product_family IS NOT NULL").distinct().collect()
    return sorted(r.product_family for r in rows) or [""]


def cross_design(panel: DataFrame, families: Sequence[str]) -> DataFrame:
    """One equation row per complete (month, region) and demand family.

    The panel is pivoted on ``families``, whose log prices become ``lnp_0``,
    ``lnp_1`` and so on; rows missing any family (or the indicator) are
    dropped; fuel CPI is standardized over the kept rows (scalar subqueries,
    no window).
    """
    wide = panel.groupBy("month", "sales_region").pivot("product_family", list(families)).agg(
        F.first("ln_q", ignorenulls=True), F.first("ln_p", ignorenulls=True),
        F.first("fuel_cpi", ignorenulls=True))
    at = range(len(families))
    values = [f"{kind}_{i}" for i in at for kind in ("q", "lnp", "f")]
    wide = wide.toDF("month", "sales_region", *values)
    fuel = sum((F.col(f"f_{i}") for i in at), F.lit(0.0)) / len(families)
    cond = F.lit(True)
    for c in values:
        cond = cond & F.col(c).isNotNull()
    complete = wide.filter(cond).withColumn("_fuel", fuel)
    mu = complete.select(F.avg("_fuel")).scalar()
    sd = complete.select(F.stddev_samp("_fuel")).scalar()
    eqs = F.array(*[F.struct(F.lit(f).alias("demand_family"), F.col(f"q_{i}").alias("y"))
                    for i, f in enumerate(families)])
    return complete.select(
        "month", "sales_region", F.inline(eqs),
        *[f"lnp_{i}" for i in at],
        F.coalesce(F.try_divide(F.col("_fuel") - mu, sd), F.lit(0.0)).alias("fuel_z"))


def cross_elasticity(design: DataFrame, families: Sequence[str],
                     substitute: float = 0.05, alpha: float = 0.05) -> DataFrame:
    """Elasticity matrix: row = demand family, column = price family."""
    xs = [f"lnp_{i}" for i in range(len(families))] + ["fuel_z"]
    fits = grouped_ols(design, ["demand_family"], xs, "y")
    cells = F.array(*[F.struct(F.lit(f).alias("price_family"), F.col("coef")[i].alias("elasticity"),
                               F.col("se")[i].alias("std_error"),
                               F.col("tstat")[i].alias("t_statistic"),
                               F.col("pvalue")[i].alias("p_value"))
                      for i, f in enumerate(families)])
    long = fits.select("demand_family", F.col("n").alias("n_observations"), F.inline(cells))
    e, p = F.col("elasticity"), F.col("p_value")
    own = F.col("demand_family") == F.col("price_family")
    sig = F.coalesce(p < alpha, F.lit(False))
    rel = first_match([(own, "own_price"), (sig & (e > substitute), "substitute"),
                       (sig & (e < -substitute), "complement")], "independent")
    return long.select("demand_family", "price_family", "elasticity", "std_error", "t_statistic",
                       "p_value", own.alias("is_own_price"), sig.alias("is_significant"),
                       rel.alias("relationship_type"), "n_observations")


def elasticity_matrix(matrix: DataFrame) -> DataFrame:
    """The matrix in wide form: one row per demand family, price families in ascending order."""
    cells = F.array_sort(F.collect_list(F.struct("price_family", "elasticity", "p_value")))

    def related(kind: str):
        return F.count_if(F.col("relationship_type") == kind).cast("bigint")

    return (matrix.groupBy("demand_family")
            .agg(cells.alias("_cells"),
                 F.max(F.when(F.col("is_own_price"), F.col("elasticity"))).alias("own_elasticity"),
                 related("substitute").alias("substitute_count"),
                 related("complement").alias("complement_count"),
                 related("independent").alias("independent_count"))
            .select("demand_family", F.col("_cells.price_family").alias("price_families"),
                    F.col("_cells.elasticity").alias("elasticities"),
                    F.col("_cells.p_value").alias("p_values"), "own_elasticity",
                    "substitute_count", "complement_count", "independent_count"))


def top_substitutes(matrix: DataFrame, k: int = 5) -> DataFrame:
    return (matrix.filter(F.col("relationship_type") == "substitute")
            .orderBy(F.col("elasticity").desc(), "demand_family", "price_family")
            .limit(k)
            .select("demand_family", "price_family", "elasticity", "p_value",
                    (10 * F.col("elasticity")).alias("demand_change_pct_10")))


def elasticity_of(own: DataFrame) -> DataFrame:
    """product_id -> own elasticity, the input of pass-through and price scenarios."""
    return own.select("product_id", F.col("own_elasticity").alias("e"))
