"""Compress vectors to a few bytes: one codebook entry for each of their parts.

Codebooks are trained on all vectors by Lloyd's rounds of assigning and
averaging. Every part of a vector keeps its entry and the exact distance to
it. If that entry did not move in a round, only moved entries can have come
closer, so the part is compared with those alone; the other parts are compared
with the whole codebook. Vectors stay in Spark; only codebooks, whose size
does not depend on the data's, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import new_run_dir

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 1 << 20  # of a component, after scaling; keeps squared distances exact in doubles


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, held within LARGEST; null if any component is null, NaN or infinite."""

    def scaled(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")

    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, scaled))


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of values and entries; exact, as all terms are whole numbers below 2^53."""
    return (values**2).sum(axis=1)[:, None] - 2 * values @ entries.T + (entries**2).sum(axis=1)


def reassign(
    values: np.ndarray, codes: np.ndarray, errors: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row (lowest index of equal ones) and its squared distance, from those of the last round."""
    codes, errors = codes.copy(), errors.copy()
    again = moved[codes]
    if again.any():
        all_distances = distances(values[again], entries)
        codes[again] = all_distances.argmin(axis=1)
        errors[again] = all_distances.min(axis=1)
    places = np.flatnonzero(moved)
    kept = np.flatnonzero(~again)
    if len(places) and len(kept):
        to_moved = distances(values[kept], entries[places])
        best = to_moved.argmin(axis=1)
        error, code = to_moved.min(axis=1), places[best]
        closer = (error < errors[kept]) | ((error == errors[kept]) & (code < codes[kept]))
        codes[kept[closer]], errors[kept[closer]] = code[closer], error[closer]
    return codes, errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` (source, vector, codes, errors) brought up to date with the codebooks."""
    shared = rows.sparkSession.sparkContext.broadcast((books, moved))
    parts, _, width = books.shape
    names = rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            values = _matrix(batch.column("vector"), parts * width).astype(np.float64)
            codes = _matrix(batch.column("codes"), parts).copy()
            errors = _matrix(batch.column("errors"), parts).astype(np.float64)
            for p in range(parts):
                own = values[:, p * width : (p + 1) * width]
                codes[:, p], errors[:, p] = reassign(own, codes[:, p], errors[:, p], books[p], moved[p])
            offsets = np.arange(0, codes.size + 1, parts, dtype=np.int32)
            lists = [pa.ListArray.from_arrays(offsets, x.ravel()) for x in (codes, errors.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("vector"), *lists], names)

    return rows.mapInArrow(assign, rows.schema)


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after averaging; each task adds up its own vectors first."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            values = _matrix(batch.column("vector"), parts * width).astype(np.int64)
            codes = _matrix(batch.column("codes"), parts)
            for p in range(parts):
                own = np.pad(values[:, p * width : (p + 1) * width], ((0, 0), (0, 1)), constant_values=1)
                np.add.at(sums, p * entries + codes[:, p], own)
        used = np.flatnonzero(sums[:, -1])
        places = np.repeat(used, width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(np.tile(np.arange(width + 1), len(used))), pa.array(sums[used].ravel())],
            ["entry", "component", "total"],
        )

    totals = np.zeros((parts * entries, width + 1), np.int64)
    summed = (
        assigned.select("vector", "codes")
        .mapInArrow(add_up, "entry long, component long, total long")
        .groupBy("entry", "component")
        .agg(F.sum("total").alias("total"))
    )
    for row in summed.collect():  # one row per entry and component
        totals[row.entry, row.component] = row.total
    new = books.reshape(parts * entries, width).astype(np.int64)
    used = totals[:, -1] > 0
    new[used] = totals[used, :-1] // totals[used, -1:]
    return new.reshape(books.shape).astype(np.float64)


def compress(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of whole-numbered vectors (arrays of int), and the codebooks: part x entry x component.

    The frame holds codes (array of entry numbers, one per part), error (sum
    of the parts' squared distances) and the other columns of ``vectors`` in
    the struct column ``source``. Null vectors are left out, as are those
    whose length differs from that of the first vector by id. The first
    codebooks are the parts of the ``entries`` vectors with the smallest ids;
    of equal ids, the smaller vector comes first. An empty table gives no
    codes and empty codebooks.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "vector-codes")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    others = F.struct(*(f"`{name}`" for name in vectors.columns if name != vector_col))
    kept = stored(
        vectors.where(F.col(vector_col).isNotNull()).select(others.alias("source"), F.col(vector_col).alias("vector")), "vectors"
    )
    firsts = kept.orderBy(F.col(f"source.`{id_col}`").asc_nulls_last(), "vector").select("vector")
    size = len((firsts.first() or [range(parts)])[0])
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == size)
    seeds = [row.vector for row in firsts.where(F.size("vector") == size).limit(entries).collect()]
    books = np.array(seeds, np.float64).reshape(len(seeds), parts, size // parts).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)  # so the first round compares every part with all entries
    zeros = [F.array_repeat(F.lit(0).cast(kind), parts).alias(name) for name, kind in (("codes", "int"), ("errors", "long"))]
    assigned = kept.select("*", *zeros)
    if seeds:
        assigned = stored(_assigned(assigned, books, moved), "codes-0")
        for step in range(1, rounds + 1):
            means = _means(assigned, books)
            moved, books = (means != books).any(axis=2), means
            assigned = stored(_assigned(assigned, books, moved), f"codes-{step}")
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e)
    return assigned.select("source", "codes", error.alias("error")), books
