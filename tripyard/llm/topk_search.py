"""Exact top-k search by inner product with MaxScore pruning.

Vectors are stored in shards, dimension by dimension, so that each dimension
is a posting list with a known range. For each query the dimensions split
into essential ones and those whose combined bounds cannot lift a vector
over the query's k-th best score so far. Essential lists are summed for all
vectors of a shard; the others are probed only for vectors still competitive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import new_run_dir

SHARD_BITS = 13
SHARD_VECTORS = 1 << SHARD_BITS
BLOCK_QUERIES = 2048
HELD_BLOCKS = 16  # query blocks whose best a task keeps before it hands them on
_EXACT = 2.0**53  # up to which doubles hold every integer


class Best:
    """The k best vectors so far of each query in a block."""

    def __init__(self, queries: np.ndarray, names: np.ndarray, places: np.ndarray, k: int):
        self.queries, self.names, self.places, self.k = queries, names, places, k
        self.found: list[np.ndarray] = [np.empty((0, 2), np.int64)] * len(names)
        self.least = np.full(len(names), -np.inf)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.found[query], np.stack([scores.astype(np.int64), ids], axis=1)])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[: self.k]]
        self.found[query] = rows
        if len(rows) == self.k:
            self.least[query] = rows[-1, 0]

    def search(self, vectors: np.ndarray, ids: np.ndarray, shard: int) -> None:
        """Search a shard of vectors (dimensions x vectors)."""
        dims = max(len(vectors), self.queries.shape[1])
        vectors = np.pad(vectors, ((0, dims - len(vectors)), (0, 0)))
        queries = np.pad(self.queries, ((0, 0), (0, dims - self.queries.shape[1])))
        high, low = vectors.max(axis=1), vectors.min(axis=1)
        size = dims * max(1.0, float(np.abs(queries.astype(float)).max())) * max(1.0, -float(low.min()), float(high.max()))
        kind = np.float64 if size < _EXACT else np.int64
        vectors, queries = vectors.astype(kind), queries.astype(kind)
        most = np.maximum(queries * high, queries * low)
        spread = np.abs(queries) * (high - low)
        own = {int(at) % SHARD_VECTORS: i for i, at in enumerate(self.places) if at >> SHARD_BITS == shard}
        step = min(1024, vectors.shape[1])  # the first vectors give the queries their first bounds
        for start, stop in ((0, step), (step, vectors.shape[1])):
            if start == stop:
                continue
            part = vectors[:, start:stop]
            order = np.argsort(spread, axis=1)
            sums = np.cumsum(np.take_along_axis(spread, order, axis=1), axis=1)
            to_beat = self.least - (most.sum(axis=1) - spread.sum(axis=1))
            inessential = np.zeros(queries.shape, bool)
            np.put_along_axis(inessential, order, sums < to_beat[:, None], axis=1)
            partial = np.where(inessential, 0, queries) @ part
            bound = np.where(inessential, most, 0).sum(axis=1)
            rows, columns = np.nonzero(partial + bound[:, None] >= self.least[:, None])
            ends = np.searchsorted(rows, np.arange(len(queries) + 1))
            for query in np.flatnonzero(np.diff(ends)).tolist():
                chosen = columns[ends[query] : ends[query + 1]]
                scores = partial[query, chosen]
                rest = np.flatnonzero(inessential[query])
                if len(rest):
                    scores = scores + queries[query, rest] @ part[np.ix_(rest, chosen)]
                mine = [at for at, i in own.items() if i == query] if own else []
                keep = (scores >= self.least[query]) & ~np.isin(chosen + start, mine)
                self.add(query, scores[keep], ids[chosen[keep] + start])


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components as floor(scale * x); null for a null vector or one with a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def search(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "vector", k: int = 10) -> DataFrame:
    """The k vectors of highest inner product for every row that ``is_query`` selects.

    ``vector_col`` holds arrays of whole numbers; rows where it or the id is
    null take no part, and shorter vectors count as filled up with zeros.
    Every row but the query's own is a candidate, also one that repeats its
    id. Returns query_id, rank (from 1), the found row's id and score; equal
    scores rank by smaller id. Queries are a stated part of the rows: their
    blocks meet all shards, and each task keeps only k rows per query.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "topk-search")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 24
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_VECTORS):
                ids, lists, asked = batch.slice(start, SHARD_VECTORS).columns
                lengths = np.diff(lists.offsets.to_numpy())
                filled = np.arange(max(1, lengths.max()))[:, None] < lengths
                matrix = np.zeros(filled.shape, np.int64)
                matrix.T[filled.T] = lists.flatten().to_numpy()
                at = np.flatnonzero(asked.to_numpy(zero_copy_only=False))
                names = ids.to_numpy()
                places = at + (number << SHARD_BITS)
                row = [number, matrix.tobytes(), names.tobytes()]
                queries = [{"name": int(names[i]), "place": int(p), "query": matrix[:, i].tolist()} for i, p in zip(at, places)]
                kinds = [pa.int64(), pa.binary(), pa.binary()]
                query = pa.struct([("name", pa.int64()), ("place", pa.int64()), ("query", pa.list_(pa.int64()))])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x], t) for x, t in zip(row, kinds)), pa.array([queries], pa.list_(query))],
                    ["shard", "vectors", "ids", "queries"],
                )
                number += 1

    schema = "shard long, vectors binary, ids binary, queries array<struct<name: long, place: long, query: array<long>>>"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked")
    )
    rows.where("id is not null and vector is not null").mapInArrow(shard, schema).write.parquet(f"{run}/shards")
    shards = spark.read.parquet(f"{run}/shards")
    queries = shards.select(F.inline("queries"))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = queries.groupBy(F.pmod(F.xxhash64("place"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("name", "place", "query")).alias("asked")
    )

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Best] = {}

        def hand_on(best: Best) -> pa.RecordBatch:
            counts = [len(rows) for rows in best.found]
            found = np.concatenate([np.empty((0, 2), np.int64), *best.found])
            columns = [np.repeat(best.places, counts), np.repeat(best.names, counts), found[:, 1], found[:, 0]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "query_id", "id", "score"])

        for batch in batches:
            for block, asked, number, matrix, ids in zip(*batch.columns):
                if (key := block.as_py()) not in held:
                    if len(held) == HELD_BLOCKS:
                        yield hand_on(held.pop(next(iter(held))))
                    names, places, lists = asked.values.flatten()
                    size = max(1, max(map(len, lists.to_pylist())))
                    vectors = np.array([x + [0] * (size - len(x)) for x in lists.to_pylist()], np.int64)
                    held[key] = Best(vectors, names.to_numpy(), places.to_numpy(), k)
                names = np.frombuffer(ids.as_buffer(), np.int64)
                held[key].search(np.frombuffer(matrix.as_buffer(), np.int64).reshape(-1, len(names)), names, number.as_py())
        for best in held.values():
            yield hand_on(best)

    met = asked.crossJoin(shards.select("shard", "vectors", "ids"))
    found = met.mapInArrow(seek, "place long, query_id long, id long, score long")
    ranked = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
