"""The measure vocabulary shared by reports and dashboard datasets.

Reports read *valid* trips: fact rows that are not refunds or disputes.
Measures are aggregated on the fact's exact decimals; reports round them to two
places (halves away from zero) while dashboard datasets keep them unrounded.
Averages skip NULLs, so measures in one row may have different denominators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.expressions import as_double, round2


def valid_trips(fact: DataFrame) -> DataFrame:
    return fact.where(~F.col("is_negative_transaction"))


def trips() -> Column:
    return F.count(F.lit(1))


def revenue() -> Column:
    return F.sum("total_amount")


def mean(c: str) -> Column:
    return F.avg(c)


# Name of each measure -> aggregate expression, for the common report measures.
MEASURES = {
    "trips": trips,
    "revenue": revenue,
    "avg_revenue": lambda: mean("total_amount"),
    "avg_distance": lambda: mean("trip_distance"),
    "avg_duration": lambda: mean("trip_duration_minutes"),
    "avg_revenue_per_mile": lambda: mean("revenue_per_mile"),
    "avg_tip_percentage": lambda: mean("tip_percentage"),
    "avg_tip": lambda: mean("tip_amount"),
    "avg_speed_mph": lambda: mean("average_speed_mph"),
}


def measure(name: str, alias: str | None = None, rounded: bool = True) -> Column:
    """An aggregate from the vocabulary; counts stay exact integers."""
    agg = MEASURES[name]()
    if name != "trips":
        agg = round2(agg) if rounded else as_double(agg)
    return agg.alias(alias or name)


def measures(*names: str | tuple[str, str], rounded: bool = True) -> list[Column]:
    """Several measures; a (name, alias) pair renames one in the output."""
    out = []
    for n in names:
        name, alias = (n, n) if isinstance(n, str) else n
        out.append(measure(name, alias, rounded))
    return out
