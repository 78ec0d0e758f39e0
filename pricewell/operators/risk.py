"""Cost-shock scenarios per product: pass-through, margin at risk, recommended prices.

Each starts from per-product aggregates of the margin lines (one row per
product) and the product's own-price elasticity, so the order lines are
read once and reduced before anything is joined; the per-product tables
are small, and Spark picks their joins by size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.columns import first_match

SHOCKS = (-20.0, -10.0, 10.0, 20.0, 30.0)
PASS_THROUGH = (0.0, 0.25, 0.5, 0.75, 1.0)
SPIKE_PCT = 10.0
CEILING_MARKUP = 1.3


def pass_through(margins: DataFrame, elasticity: DataFrame,
                 shocks: Sequence[float] = SHOCKS,
                 shares: Sequence[float] = PASS_THROUGH) -> DataFrame:
    """Price, volume and margin effect of feedstock shocks passed on at various shares.

    ``elasticity`` has ``product_id`` and ``e``; products without one are left out.
    """
    costed = F.col("is_costed")
    per = margins.groupBy("product_id").agg(
        F.avg("margin_pct").alias("_base"),
        F.avg(F.when(costed, F.col("feedstock_cost_per_mt"))).alias("_feed"),
        F.avg(F.when(costed, F.col("unit_cost"))).alias("_uc"))
    grid = F.array(*[F.struct(F.lit(float(s)).alias("shock_pct"),
                              F.lit(float(t)).alias("pass_through"))
                     for s in shocks for t in shares])
    j = per.join(elasticity.filter(F.col("e").isNotNull()), "product_id")
    s, t = F.col("shock_pct"), F.col("pass_through")
    share = F.try_divide(F.col("_feed"), F.col("_uc"))
    return j.select("product_id", "_base", "e", share.alias("_share"), F.inline(grid)).select(
        "product_id", "shock_pct", "pass_through", (s * t).alias("price_change_pct"),
        (F.col("e") * s * t).alias("volume_change_pct"),
        (F.col("_base") - s * (1 - t) * F.col("_share")).alias("new_margin_pct"),
        ((s > 0) & ((t < 0.5) | (t > 0.9))).alias("flag"))


def spike_frequency(index: DataFrame, mapping: DataFrame, threshold: float = SPIKE_PCT) -> DataFrame:
    """Share of observations of each product's mapped series with a 30-observation rise above
    the threshold. Series are counted first, then pooled per product through the mapping."""
    per_code = index.groupBy("index_code").agg(
        F.count(F.lit(1)).alias("_obs"),
        F.count_if(F.col("price_change_pct_30d") > threshold).alias("_spikes"))
    m = mapping.select("product_id", F.col("feedstock_index_code").alias("index_code"))
    return (m.join(per_code, "index_code")
            .groupBy("product_id")
            .agg(F.try_divide(F.sum("_spikes").cast("double"), F.sum("_obs")).alias("spike_frequency")))


def margin_at_risk(margins: DataFrame, elasticity: DataFrame, spikes: DataFrame,
                   shock: float = 0.10) -> DataFrame:
    per = margins.filter(F.col("is_costed")).groupBy("product_id").agg(
        F.sum("quantity_mt").alias("volume"), F.avg("feedstock_cost_per_mt").alias("_feed"),
        F.avg("unit_price").alias("_price"))
    j = (per.join(elasticity, "product_id", "left")
         .join(spikes, "product_id", "left"))
    lost = shock * F.col("_feed") * F.col("volume")
    rise = F.try_divide(100 * shock * F.col("_feed"), F.col("_price"))
    e = F.coalesce(F.col("e"), F.lit(0.0))
    return (j.withColumn("margin_lost", lost).withColumn("price_rise_needed_pct", rise)
            .select("product_id", "volume", "margin_lost", "price_rise_needed_pct",
                    (F.col("volume") * (1 - F.pow(1 + F.col("price_rise_needed_pct") / 100, e)))
                    .alias("volume_lost"),
                    "spike_frequency",
                    (F.col("margin_lost") * F.col("spike_frequency")).alias("expected_loss")))


def price_recommendations(guidance: DataFrame, elasticity: DataFrame,
                          ceiling_markup: float = CEILING_MARKUP) -> DataFrame:
    """Floor, optimal and ceiling price per product and region.

    The optimal markup price C e / (1 + e) holds for elastic demand
    (e < -1) and is clamped to [floor, ceiling]; otherwise the ceiling.
    """
    g = guidance.filter(F.col("min_cost_to_serve").isNotNull()).join(
        elasticity.filter(F.col("e").isNotNull()), "product_id")
    c, e = F.col("min_cost_to_serve"), F.col("e")
    floor, ceiling = F.col("floor_price"), ceiling_markup * c
    raw = c * e / (1 + e)
    clamped = F.least(F.greatest(raw, floor), ceiling)
    optimal = F.when(e < -1, clamped).otherwise(ceiling)
    avg30 = F.col("avg_price_30d")
    out = g.select("product_id", "destination_region", floor.alias("floor_price"),
                   optimal.alias("optimal_price"), ceiling.alias("ceiling_price"), avg30)
    o = F.col("optimal_price")
    position = first_match([(avg30.isNull(), "AT_MARKET"), (o > 1.05 * avg30, "ABOVE_MARKET"),
                            (o < 0.95 * avg30, "BELOW_MARKET")], "AT_MARKET")
    return out.select("product_id", "destination_region", "floor_price", "optimal_price",
                      "ceiling_price", (0.95 * o).alias("low_case"), (1.05 * o).alias("high_case"),
                      position.alias("market_position"))
