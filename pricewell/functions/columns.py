"""Column expressions shared by the jobs. All run inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(col(num), col(den))


def first_match(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """Searched CASE: the value of the first true condition, else ``default``."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def week_start(d: Column | str) -> Column:
    """Monday on or before the date (Spark weeks start on Monday)."""
    return F.trunc(col(d), "week")


def month_start(d: Column | str) -> Column:
    return F.trunc(F.to_date(col(d)), "month")


def clip_log(x: Column | str, floor: float) -> Column:
    """ln(max(x, floor)), keeping null as null (``greatest`` would turn it into the floor)."""
    c = col(x)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.log(F.when(c < floor, F.lit(floor)).otherwise(c)))


def snippet(text: Column | str, n: int) -> Column:
    """First n characters, followed by '...' when the text is longer."""
    c = col(text)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def price_trend(change_pct: Column | str) -> Column:
    """Class of a 7-observation percent change of a market series."""
    c = col(change_pct)
    return first_match([(c > 10, "SPIKE"), (c > 5, "RISING"), (c < -10, "CRASH"),
                        (c < -5, "FALLING")], "STABLE")


def feedstock_trend(change_pct: Column | str) -> Column:
    """Coarser class used by the price guidance."""
    c = col(change_pct)
    return first_match([(c > 5, "RISING"), (c < -5, "FALLING")], "STABLE")


def elasticity_class(e: Column | str) -> Column:
    c = col(e)
    return first_match([(c < -1, "ELASTIC"), (c > -1, "INELASTIC")], "UNIT")


def pricing_strategy(e: Column | str) -> Column:
    c = col(e)
    return first_match([(c < -1.5, "PRICE_SENSITIVE"), (c > -1, "PRICING_POWER")], "MODERATE")


def significance_stars(p: Column | str) -> Column:
    c = col(p)
    return first_match([(c < 0.01, "***"), (c < 0.05, "**"), (c < 0.1, "*")], "")


def price_action(change_pct: Column | str) -> Column:
    c = col(change_pct)
    return first_match([(c > 2, "INCREASE"), (c < -2, "DECREASE")], "HOLD")


def calendar_features(d: Column | str) -> dict[str, Column]:
    c = col(d)
    m = F.month(c)
    return {
        "month": m,
        "quarter": F.quarter(c),
        "year": F.year(c),
        "day_of_week": F.dayofweek(c) - 1,
        "is_q4": F.quarter(c) == 4,
        "is_winter": m.isin(12, 1, 2),
    }


def normalize_key(name: Column | str) -> Column:
    """'Poly Olefins' -> 'POLY_OLEFINS'."""
    return F.upper(F.regexp_replace(col(name), " ", "_"))


def display_name(key: Column | str) -> Column:
    """'POLY_OLEFINS' -> 'Poly Olefins'."""
    return F.initcap(F.regexp_replace(col(key), "_", " "))


def json_results(text: Column | str, item_schema: str) -> Column:
    """The ``results`` array of a JSON response as an array of structs.

    Use with ``inline`` to turn the hits into rows:
    ``df.select(F.inline(json_results("response", "report_id bigint, score double")))``.
    """
    return F.from_json(col(text), f"results array<struct<{item_schema}>>").getField("results")
