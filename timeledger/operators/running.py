"""Totals over the earlier or later rows of groups that may hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

COMBINE = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "min": F.least, "max": F.greatest}
TOTAL = {"sum": F.sum, "min": F.min, "max": F.max}


def with_earlier(rows: DataFrame, keys: list[str], part: str, order: str, totals: dict[str, tuple[str, str]],
                 backwards: bool = False) -> DataFrame:
    """Add totals over the rows before each row of its group, or behind it with ``backwards``.

    A window over the whole group would put it into one task. Here groups are cut into parts, such as
    days, and only each part's total is carried over to the others. ``part`` has to rise with
    ``order``. ``totals`` maps a new column to (sum, min or max, column). Without earlier rows a sum is 0,
    the others are null. Keys and parts must not be null.
    """
    direction = F.desc if backwards else F.asc
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    in_part = before(Window.partitionBy(*keys, part).orderBy(direction(order)))
    over_parts = before(Window.partitionBy(*keys).orderBy(direction(part)))
    parts = rows.groupBy(*keys, part).agg(*(TOTAL[kind](column).alias(f"carried_{new}") for new, (kind, column) in totals.items()))
    carried = parts.select(*keys, part, *(TOTAL[kind](f"carried_{new}").over(over_parts).alias(f"carried_{new}")
                                          for new, (kind, _) in totals.items()))
    inside = rows.select("*", *(TOTAL[kind](column).over(in_part).alias(f"inside_{new}") for new, (kind, column) in totals.items()))
    return inside.join(carried, [*keys, part]).select(
        *rows.columns,
        *(COMBINE[kind](F.col(f"inside_{new}"), F.col(f"carried_{new}")).alias(new) for new, (kind, _) in totals.items()))
