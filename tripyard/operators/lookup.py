"""Joins against small lookup tables.

A lookup is broadcast only after its row count is checked against a bound;
beyond the bound the join falls back to a shuffle join, so a lookup that
grows never turns into an oversized broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows broadcast for a dimension lookup. Zones, codes and
# per-file tables stay far below it.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None
) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    ``known_rows`` states the size of a frame built in the job itself (a
    fixed code table), which skips the counting job.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def zone_lookup(zones: DataFrame, prefix: str = "", key: str = "locationid") -> DataFrame:
    """Zone attributes keyed by location id, columns renamed with ``prefix``."""
    cols = [F.col("locationid").alias(key)]
    for name in ("borough", "zone", "service_zone"):
        if name in zones.columns:
            cols.append(F.col(name).alias(f"{prefix}{name}"))
    return zones.select(*cols)


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join keeping every fact row; the lookup key column is dropped.

    The lookup must be unique in its key (a dimension), so no fact row is
    multiplied.
    """
    small = bounded_broadcast(lookup, max_rows)
    joined = fact.join(small, fact[fact_key] == small[lookup_key], "left")
    return joined.drop(small[lookup_key])
