"""Dates written in several styles, and the style that a set of dates agrees on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact form and date pattern of every style, in order of preference.
DATE_STYLES = {
    "iso": ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    "day_first": ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    "month_first": ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    "timestamp": ("^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00$", "yyyy-MM-dd HH:mm:ss"),
}


def date_in_style(text: Column, style: str) -> Column:
    """A valid calendar date in exactly this style; NULL for anything else."""
    form, pattern = DATE_STYLES[style]
    return F.when(text.rlike(form), F.try_to_date(text, pattern))


def vote_date_styles(rows: DataFrame, by: list[str], date_col: str) -> DataFrame:
    """The date style of every group of rows: the one in which most of its dates are valid.

    Returns the columns ``by``, ``row_count``, ``status`` and
    ``date_style``.  A group is ``unreadable`` if no date is valid in any
    style, and ``ambiguous`` if styles tie that read its dates differently;
    the style is then NULL.  Only counts are shuffled.
    """
    styles = list(DATE_STYLES)
    dates = {s: date_in_style(F.col(date_col), s) for s in styles}
    pairs = [(a, b) for i, a in enumerate(styles) for b in styles[i + 1:]]
    counts = rows.select(*by, *[d.alias(f"_{s}") for s, d in dates.items()]).groupBy(*by).agg(
        F.count("*").alias("row_count"), *[F.count(f"_{s}").alias(f"_n_{s}") for s in styles],
        *[F.bool_and(F.col(f"_{a}").eqNullSafe(F.col(f"_{b}"))).alias(f"_{a}_{b}") for a, b in pairs])
    most = F.greatest(*[F.col(f"_n_{s}") for s in styles])
    first = F.coalesce(*[F.when(F.col(f"_n_{s}") == most, F.lit(s)) for s in styles])
    rival = reduce(Column.__or__, [(first == a) & (F.col(f"_n_{b}") == most) & ~F.col(f"_{a}_{b}") for a, b in pairs])
    status = F.when(most == 0, "unreadable").when(rival, "ambiguous").otherwise("loaded")
    return counts.select(*by, "row_count", status.alias("status"), F.when(status == "loaded", first).alias("date_style"))
