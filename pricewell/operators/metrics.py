"""Named business metrics over the costed order lines.

A small semantic model: dimensions and metrics are named ``Column``
expressions with synonyms, so a caller can ask for "margin by region and
family in Q3" without writing the aggregation. Resolution happens on the
driver over names only; the query itself is one filter and one grouped
aggregation in Spark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.operators.margins import PROBLEM_STATUSES


@dataclass(frozen=True)
class Named:
    name: str
    expr: Column
    synonyms: tuple[str, ...] = field(default_factory=tuple)
    description: str = ""


def _dimensions() -> list[Named]:
    c = F.col
    return [
        Named("product_name", c("product_name"), ("item", "material"), "Product name"),
        Named("product_family", c("product_family"), ("range",),
              "Product family"),
        Named("product_category", c("product_category"), ("kind of product",), "Product category"),
        Named("customer_name", c("customer_name"), ("buyer", "account"), "Customer name"),
        Named("customer_segment", c("customer_segment"), ("market",), "Customer segment"),
        Named("customer_tier", c("customer_tier"), ("account tier",), "Customer tier"),
        Named("sales_region", c("sales_region"), ("where sold", "territory"),
              "Sales region"),
        Named("sales_channel", c("sales_channel"), ("route to market",), "Sales channel"),
        Named("deal_status", c("deal_status"), ("deal health",),
              "Margin class of the line"),
        Named("order_date", c("order_date"), ("day",), "Order date"),
        Named("order_month", F.trunc(c("order_date"), "month"), ("month",), "Order month"),
        Named("order_quarter", F.quarter(c("order_date")), ("quarter",), "Calendar quarter"),
        Named("order_year", F.year(c("order_date")), ("year",), "Calendar year"),
    ]


def _metrics() -> list[Named]:
    c = F.col
    return [
        Named("total_revenue", F.sum(c("net_revenue")), ("turnover", "money in"),
              "Total net revenue"),
        Named("total_volume", F.sum(c("quantity_mt")), ("tonnes", "how much"),
              "Total volume in metric tonnes"),
        Named("total_margin", F.sum(c("margin")), ("earnings",),
              "Total margin"),
        Named("avg_margin_pct", F.avg(c("margin_pct")), ("margin rate",),
              "Mean of line margin percentages"),
        Named("avg_selling_price", F.avg(c("unit_price")), ("price per tonne",),
              "Mean selling price per tonne"),
        Named("deal_count", F.countDistinct(c("order_id")), ("order count",),
              "Distinct orders"),
        Named("underpriced_deals",
              F.sum(F.when(c("deal_status").isin(*PROBLEM_STATUSES), 1).otherwise(0))
              .cast("bigint"), ("weak deals",),
              "Lines priced at a loss or below half the target margin"),
    ]


class SemanticModel:
    def __init__(self, dimensions: Sequence[Named], metrics: Sequence[Named]):
        self.dimensions = {d.name: d for d in dimensions}
        self.metrics = {m.name: m for m in metrics}
        self._alias = {}
        for kind, items in (("dimension", dimensions), ("metric", metrics)):
            # "sales_region" is also "sales region" and, as no other name ends so, "region".
            last = [it.name.rsplit("_", 1)[-1] for it in items]
            for it, end in zip(items, last):
                short = (end,) if last.count(end) == 1 else ()
                for word in (it.name, it.name.replace("_", " "), *short, *it.synonyms):
                    self._alias[(kind, word.lower().strip())] = it.name

    def resolve(self, kind: str, word: str) -> str:
        key = (kind, word.lower().strip())
        if key not in self._alias:
            known = sorted(self.dimensions if kind == "dimension" else self.metrics)
            raise KeyError(f"unknown {kind} {word!r}; known: {', '.join(known)}")
        return self._alias[key]


# Metric names of the margin model, in their display order.
ALL_METRICS = ("total_revenue", "total_volume", "total_margin", "avg_margin_pct",
               "avg_selling_price", "deal_count", "underpriced_deals")


def margin_model() -> SemanticModel:
    """The model over margin lines (built on call: its expressions need a session)."""
    return SemanticModel(_dimensions(), _metrics())


def metric_view(margins: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Margin lines with the descriptive columns the dimensions name."""
    cust = customers.select("customer_id", "customer_name", "customer_tier")
    prod = products.select("product_id", "product_name", "product_category")
    return margins.join(cust, "customer_id", "left").join(prod, "product_id", "left")


def metric_query(view: DataFrame, metrics: Sequence[str] = ALL_METRICS,
                 by: Sequence[str] = (), where: Mapping[str, object] | None = None,
                 model: SemanticModel | None = None) -> DataFrame:
    """Metrics (names or synonyms) grouped by dimensions, after equality or IN filters."""
    model = model or margin_model()
    dims = [model.resolve("dimension", d) for d in by]
    mets = [model.resolve("metric", m) for m in metrics]
    out = view
    for word, value in (where or {}).items():
        expr = model.dimensions[model.resolve("dimension", word)].expr
        if isinstance(value, (list, tuple, set)):
            out = out.filter(expr.isin(*value))
        elif value is None:
            out = out.filter(expr.isNull())
        else:
            out = out.filter(expr == value)
    aggs = [model.metrics[m].expr.alias(m) for m in mets]
    if not dims:
        return out.agg(*aggs)
    return out.groupBy(*[model.dimensions[d].expr.alias(d) for d in dims]).agg(*aggs)
