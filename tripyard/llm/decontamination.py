"""Find benchmark passages in training documents by winnowing.

A text's fingerprints are the smallest hash of k consecutive words in every
window of w such hashes. Two texts that share k + w - 1 words share a window
and therefore its fingerprint, whatever stands around it. Fingerprints of
documents and benchmark items are joined, and each match is extended over the
words next to it, which tells whether the whole passage is shared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.license_scan import licence_words
from tripyard.llm.shingles import KNOWN_WORDS, WordHashes, in_slices, utf8, window_hashes
from tripyard.session import ensure_checkpoint_dir

PASSAGE_WORDS = 10
BROADCAST_FINGERPRINTS = 1_000_000  # of the benchmark, with their surroundings: about 150 MB at most
FILTER_BITS = 1 << 24  # 2 MB, whatever the benchmark's size
_PAGE_BITS = 1 << 15  # one value of bitmap_construct_agg
_PRINT = "struct<size: int, hash: long, at: int, around: array<long>>"


def fingerprint_sizes(passage: int) -> tuple[int, int]:
    """(k, w): words in a hash and hashes in a window, so that every shared passage has a fingerprint."""
    k = (passage + 1) // 2
    return k, passage - k + 1


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every window, the first of equal ones; none if there is no whole window."""
    count = len(grams) - window + 1
    if count < 1:
        return np.zeros(0, np.int64)
    low, places = grams[:count].copy(), np.arange(count)
    for shift in range(1, window):
        smaller = grams[shift : shift + count] < low
        low[smaller] = grams[shift : shift + count][smaller]
        places[smaller] = np.flatnonzero(smaller) + shift
    return places[np.append(True, places[1:] != places[:-1])]


def fingerprints(
    text: Column, sizes: list[int], passage: int, known: Broadcast | None = None, own_size: bool = False
) -> Column:
    """Struct of a text's n_words and its prints: (size, hash, at, around).

    ``size`` is the passage length that a fingerprint stands for, ``at`` its
    first word and ``around`` the hashes of the words that a passage through
    it can hold. ``known`` is a bitmap of fingerprints worth returning. With
    ``own_size``, a text shorter than ``passage`` is one passage as a whole.
    """
    before = fingerprint_sizes(passage)[1] - 1
    width = passage + before
    outside = np.uint64(1 if own_size else 0)  # differs between the two sides, so nothing matches beyond an end

    @F.arrow_udf(f"struct<n_words: long, prints: array<{_PRINT}>>")
    def take(texts: pa.Array) -> pa.Array:
        bitmap = None if known is None else np.frombuffer(known.value, np.uint8)
        hashes = WordHashes()
        counts, found_counts = [], []
        found: dict[str, list[np.ndarray]] = {"size": [], "hash": [], "at": [], "around": []}
        for part in in_slices(utf8(texts)):
            for text in part:
                split = licence_words(text)
                words = np.fromiter(map(hashes.__getitem__, split), np.uint64, len(split))
                wanted = sizes if not own_size else [min(passage, len(words))] if split else []
                total = 0
                for size in wanted:
                    k, window = fingerprint_sizes(size)
                    grams = window_hashes(words, k)
                    at = winnow(grams, window)
                    if bitmap is not None:
                        bit = grams[at] % np.uint64(FILTER_BITS)
                        at = at[(bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    if len(at):
                        padded = np.concatenate([np.full(before, outside), words, np.full(width, outside)])
                        found["size"].append(np.full(len(at), size, np.int32))
                        found["hash"].append(grams[at].view(np.int64))
                        found["at"].append(at.astype(np.int32))
                        found["around"].append(padded[at[:, None] + np.arange(width)].view(np.int64).ravel())
                        total += len(at)
                counts.append(len(split))
                found_counts.append(total)
            if len(hashes) > KNOWN_WORDS:
                hashes.clear()
        types = {"size": np.int32, "hash": np.int64, "at": np.int32, "around": np.int64}
        flat = {name: np.concatenate([np.zeros(0, types[name]), *parts]) for name, parts in found.items()}
        around = pa.ListArray.from_arrays(np.arange(0, len(flat["around"]) + 1, width, dtype=np.int32), flat.pop("around"))
        prints = pa.StructArray.from_arrays([*map(pa.array, flat.values()), around], names=[*flat, "around"])
        offsets = np.concatenate([[0], np.cumsum(found_counts)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, prints)], names=["n_words", "prints"]
        )

    return take(text)


def shared_run(around: Column, item_around: Column, size: Column, passage: int) -> Column:
    """Extend a match: struct (first, end) of the shared words, relative to the fingerprint's first word.

    Null without a match, or if no passage of ``size`` words through the fingerprint is equal on both sides.
    """
    before = fingerprint_sizes(passage)[1] - 1

    @F.arrow_udf("struct<first: int, end: int>")
    def extend(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        matched = pc.is_valid(right)
        places = np.flatnonzero(matched.to_numpy(zero_copy_only=False))
        equal = left.filter(matched).flatten().to_numpy() == right.filter(matched).flatten().to_numpy()
        equal = equal.reshape(len(places), passage + before)
        sizes = sizes.filter(matched).to_numpy()
        first, end = np.zeros(len(matched), np.int32), np.zeros(len(matched), np.int32)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            lead = fingerprint_sizes(size)[1] - 1
            whole = np.stack(
                [equal[rows, start : start + size].all(axis=1) for start in range(before - lead, before + 1)], axis=1
            )
            hit = whole.any(axis=1)
            first[places[rows[hit]]] = whole[hit].argmax(axis=1) - lead
            end[places[rows[hit]]] = size - whole[hit, ::-1].argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(first), pa.array(end)], names=["first", "end"], mask=pa.array(end == 0))

    return extend(around, item_around, size)


def _filter_bitmap(prints: DataFrame) -> bytes:
    """A bitmap of FILTER_BITS with the bits of all fingerprints set; built in Spark, page by page."""
    bit = F.pmod(F.col("hash"), F.lit(FILTER_BITS))
    pages = (
        prints.select(F.floor(bit / _PAGE_BITS).alias("page"), (bit % _PAGE_BITS).alias("bit"))
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()  # at most FILTER_BITS in all
    )
    bitmap = bytearray(FILTER_BITS // 8)
    for row in pages:
        start = row.page * _PAGE_BITS // 8
        bitmap[start : start + _PAGE_BITS // 8] = row.bits
    return bytes(bitmap)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    passage: int = PASSAGE_WORDS,
) -> DataFrame:
    """Per document its id, n_words, hits and items.

    A passage is ``passage`` consecutive words of a benchmark item, or a
    shorter item as a whole. ``hits`` holds the runs of words (first, end) of
    the document that lie in such passages, some of which may overlap;
    ``items`` holds the distinct ids of the items found. Items without an id
    count in ``hits`` alone. Null and empty texts have no words and no hits;
    rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    item_prints = (
        items.select("item", fingerprints(F.col("text"), [], passage, own_size=True).alias("p"))
        .select("item", F.inline("p.prints"))
        .select("size", "hash", F.col("around").alias("item_around"), "item")
        .checkpoint()
    )
    sizes = sorted(row[0] for row in item_prints.select("size").distinct().collect())  # at most ``passage`` rows
    known = spark.sparkContext.broadcast(_filter_bitmap(item_prints))
    if item_prints.count() <= BROADCAST_FINGERPRINTS:
        item_prints = F.broadcast(item_prints)

    printed = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        fingerprints(F.col(text_col), sizes, passage, known).alias("p"),
    )
    matches = (
        printed.select("id", "row", "p.n_words", F.inline_outer("p.prints"))
        .join(item_prints, ["size", "hash"], "left")
        .withColumn("run", shared_run(F.col("around"), F.col("item_around"), F.col("size"), passage))
    )
    first, end = (F.col("at") + F.col(f"run.{side}") for side in ("first", "end"))
    found = F.col("run").isNotNull()
    return (
        matches.select(
            "id",
            "row",
            "n_words",
            F.when(found, F.struct(first.alias("first"), end.alias("end"))).alias("hit"),
            F.when(found, F.col("item")).alias("item"),
        )
        .groupBy("row", "id", "n_words")
        .agg(F.array_sort(F.collect_set("hit")).alias("hits"), F.collect_set("item").alias("items"))
        .select(F.col("id").alias(id_col), "n_words", "hits", "items")
    )


def words_hit(hits: Column) -> Column:
    """Number of distinct words in sorted runs (first, end)."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reached"))
    return F.aggregate(
        hits,
        start,
        lambda done, hit: F.struct(
            (done["total"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["first"], done["reached"]))).alias("total"),
            F.greatest(done["reached"], hit["end"]).alias("reached"),
        ),
        lambda done: done["total"],
    )
