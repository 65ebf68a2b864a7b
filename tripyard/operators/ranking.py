"""Top-k with ties over a whole table, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc_bounded(df: DataFrame, metric: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, rank = 1 + rows with a greater metric.

    Ties at the cut are all kept. Only the distinct metric values can decide
    ranks 1..k, and at most the k largest of them can: those are taken with
    a distributed top-k (each partition keeps k), ranked among themselves
    (at most k rows), and joined back as a broadcast of at most k rows.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    by_value = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_rows"))
    top_values = by_value.orderBy(F.col(metric).desc()).limit(k)
    above = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.select(
        metric,
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    return df.join(F.broadcast(ranked), metric, "inner")
