"""Draw the documents that look most like a target text collection.

Words are hashed to buckets, and each bucket's gain is the logarithm of how
much more frequent it is in the target than in the documents. A document's
weight is the sum of its gains; with Gumbel noise added, the highest scores
are a sample without replacement, in proportion to the exponential of the
weights. The score at the cut is found by bracketing: a quantile sketch
proposes two bounds, exact counts outside them confirm or widen the bracket,
and only what lies between is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.license_scan import licence_words
from tripyard.llm.shingles import KNOWN_WORDS, in_slices, utf8
from tripyard.session import new_run_dir

BUCKETS = 10_000
GAIN_SCALE = 1000
SORTED_AT_ONCE = 100_000  # distinct values of a bracket that are sorted, 16 bytes each
BRACKET = 0.001  # share of the rows that the first bracket takes on either side
_ROW_BITS = 33  # of monotonically_increasing_id, below the partition's number


class FeatureBuckets(dict):
    """Runs of words -> bucket, remembered while a batch of texts is read."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        value = self[feature] = zlib.crc32(feature) % self.buckets
        return value


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per text its number of words and the bucket of every run of 1 to ``longest`` words, repeats included."""
    known = FeatureBuckets(buckets)
    for part in in_slices(utf8(texts)):
        for text in part:
            words = licence_words(text)
            features = list(words)
            for size in range(2, longest + 1):
                features += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
            yield len(words), np.fromiter(map(known.__getitem__, features), np.int32, len(features))
        if len(known) > KNOWN_WORDS:
            known.clear()


def bucket_counts(texts: DataFrame, text_col: str, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in feature_buckets(batch.column(0), longest, buckets):
                np.add.at(total, found, 1)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    summed = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """floor(GAIN_SCALE * log of the ratio of the buckets' smoothed frequencies)."""
    size = float(len(target))
    all_target, all_source = float(target.sum()) + size, float(source.sum()) + size
    return np.array(
        [
            math.floor(GAIN_SCALE * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for t, s in zip(target.tolist(), source.tolist())
        ],
        np.int64,
    )


def weights(spark: SparkSession, text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """Struct of a text's n_words, n_features and weight, the sum of its features' gains."""
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        own = shared.value
        rows = [(n_words, len(found), own[found].sum()) for n_words, found in feature_buckets(texts, longest, len(own))]
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([*map(pa.array, columns)], names=["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """floor(-1000 ln(-ln u)), with u drawn from the hash of the seed and the key."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-GAIN_SCALE * F.log(-F.log(uniform)))


def kth_largest(rows: DataFrame, column: str, k: int) -> tuple[int, int, int]:
    """(value, rows above it, rows equal to it) of the k-th largest value of a column of whole numbers.

    ``1 <= k <= rows.count()``, and no value is null. Counts decide whether a
    bracket is right, so an inexact sketch costs a round, not correctness.
    Brackets of more than SORTED_AT_ONCE values are bracketed again.
    """
    above_all, value = 0, F.col(column)
    total, low, high = rows.agg(F.count("*"), F.min(column), F.max(column)).first()
    while low < high:
        inside = rows.where(value.between(low, high))
        values = inside.groupBy(column).agg(F.count("*").alias("n")).orderBy(F.col(column).desc())
        if total <= SORTED_AT_ONCE:
            for found, n in values.collect():
                if above_all + n >= k:
                    return found, above_all, n
                above_all += n
        share, margin = 1 - (k - above_all) / total, BRACKET
        while True:
            ends = [max(0.0, share - margin), min(1.0, share + margin)]
            lower, upper = inside.agg(F.percentile_approx(column, ends, 10_000)).first()[0]
            lower, upper = (lower if ends[0] > 0 else low), (upper if ends[1] < 1 else high)
            over, between = inside.agg(F.count_if(value > upper), F.count_if(value.between(lower, upper))).first()
            if above_all + over < k <= above_all + over + between:
                break
            margin *= 4
        if (lower, upper) == (low, high):  # few values, each of many rows: none can be cut off
            middle = low + (high - low) // 2
            over, equal = inside.agg(F.count_if(value > middle), F.count("*")).first()
            if above_all + over >= k:
                lower, over, between = middle + 1, 0, over
            else:
                upper, between = middle, equal - over
        above_all, total, low, high = above_all + over, between, lower, upper
    return low, above_all, total


def highest(rows: DataFrame, count: int, order: list[tuple[str, bool]]) -> DataFrame:
    """The ``count`` first rows by the columns of ``order`` (name, descending), all whole numbers without nulls.

    Rows equal in every column of ``order`` must not exist at the cut.
    """
    if count <= 0:
        return rows.where("false")
    taken, tied = F.lit(False), F.lit(True)
    for name, descending in order:
        key = F.col(name) if descending else -F.col(name)
        cut, above, equal = kth_largest(rows.where(tied).select(key.alias("key")), "key", count)
        taken |= tied & (key > cut)
        tied &= key == cut
        count -= above
        if count == equal:
            break
    return rows.where(taken | tied)


def with_ranks(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """Add ``rank``, 1 for the first row: sorted by ranges, each range counted on from those before it."""
    spark = rows.sparkSession
    place = F.monotonically_increasing_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.shiftright(place, _ROW_BITS).alias("_range"), place.bitwiseAND((1 << _ROW_BITS) - 1).alias("_place")
    ).write.parquet(folder)
    stored = spark.read.parquet(folder)
    sizes = stored.groupBy("_range").count().orderBy("_range").collect()  # one row per partition
    starts, total = [], 0
    for row in sizes:
        starts.append((row["_range"], total))
        total += row["count"]
    offsets = F.broadcast(spark.createDataFrame(starts, "_range long, _start long"))
    return stored.join(offsets, "_range").withColumn("rank", F.col("_start") + F.col("_place") + 1).drop("_range", "_place", "_start")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Score every document and rank the ``percent`` of those with ``least_words`` that resemble ``target`` most.

    Returns the id (a whole number), n_features, weight, score and rank, which
    is null for documents not drawn. Equal scores are drawn by the smaller id;
    rows that repeat an id are documents of their own, and a null id comes
    last among equal scores. Null and empty texts weigh 0 and are never drawn.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(target, target_text_col, longest, buckets), bucket_counts(docs, text_col, longest, buckets))
    run = new_run_dir(spark, "resampled")
    noise = gumbel_noise(F.coalesce(F.col("id"), F.lit(-1)), seed)
    docs.select(F.col(id_col).alias("id"), weights(spark, F.col(text_col), gains, longest).alias("w")).select(
        "id", "w.*", F.coalesce("id", F.lit((1 << 63) - 1)).alias("order"), F.monotonically_increasing_id().alias("row")
    ).withColumn("score", F.col("weight") + noise).write.parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    eligible = scores.where(F.col("n_words") >= least_words)
    drawn = highest(eligible, percent * eligible.count() // 100, [("score", True), ("order", False), ("row", False)])
    ranked = with_ranks(drawn.select("score", "order", "row"), [F.desc("score"), F.asc("order"), F.asc("row")], f"{run}/drawn")
    return scores.join(ranked.select("row", "rank"), "row", "left").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank"
    )
