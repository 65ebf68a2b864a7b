"""Near-duplicate documents: banded MinHash candidates, odd-sketch filter, exact confirmation.

Documents with equal shingle sets form one class, so thousands of copies cost
one aggregation. Classes that share a band of MinHash values meet in a
bucket. A bucket is never expanded into all its pairs: each member is first
compared with the most similar of the members chosen to represent its
buckets. Only members that are then in another component than their bucket's
representative meet the rest of the bucket, block by block inside a task that
returns links alone, and no more than it takes to join the components.
Candidates pass an odd sketch (parities of hashed MinHash samples) whose
differing bits bound the similarity, and then the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components, release_shuffles
from tripyard.llm.shingles import mix, shingle_sets, utf8
from tripyard.session import ensure_checkpoint_dir, new_run_dir

BANDS, ROWS = 32, 4  # two sets of similarity 0.8 share no band with a chance of 5e-8
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8  # 512 parity bits
_SKETCH_TYPE = ", ".join(f"o{i}: long" for i in range(SKETCH_WORDS))
_SIGNATURE = f"struct<n_shingles: long, set_hash: binary, bands: array<long>, {_SKETCH_TYPE}>"
BLOCK_SHINGLES = 1 << 17  # of a bucket's members compared at once: 1 MB
PAIRS_AT_ONCE = 1 << 18  # of two blocks' members, however short their texts are: 2 MB
BROADCAST_IDS = 4_000_000  # 8-byte ids: 32 MB
_BLOCK = 1 << 15  # shingles hashed at once, so that the values stay in the CPU's cache


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Per set the smallest value of each of the SAMPLES hash functions; zeros for an empty set."""
    numbers = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)).astype(np.uint32)
    flips, factors = numbers[:SAMPLES], numbers[SAMPLES:] | np.uint32(1)
    lows = np.zeros((len(sets), SAMPLES), np.uint32)
    waiting: list[int] = []
    size = 0
    for at, shingles in enumerate(sets):
        if len(shingles):
            waiting.append(at)
            size += len(shingles)
        if waiting and (size >= _BLOCK or at == len(sets) - 1):
            values = np.concatenate([sets[i] for i in waiting]).astype(np.uint32)
            starts = np.cumsum([0] + [len(sets[i]) for i in waiting[:-1]])
            lows[waiting] = np.stack(
                [np.minimum.reduceat((values ^ flips[i]) * factors[i], starts) for i in range(SAMPLES)], axis=1
            )
            waiting, size = [], 0
    return lows


def odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Rows of MinHash samples -> rows of parity bitmaps: each sample flips one bit."""
    bits = 64 * SKETCH_WORDS
    places = mix(minhashes.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    flat = (places + (np.arange(len(minhashes), dtype=np.uint64) * np.uint64(bits))[:, None]).ravel()
    parity = (np.bincount(flat.astype(np.int64), minlength=len(minhashes) * bits) & 1).astype(np.uint8)
    return np.packbits(parity.reshape(len(minhashes), bits), axis=1).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Differing sketch bits that two sets of at least this similarity exceed with a chance under 1e-6."""
    differing = SAMPLES * (1 - similarity)
    differing += 5 * (differing * similarity) ** 0.5
    bits = 64 * SKETCH_WORDS
    expected = bits / 2 * (1 - (1 - 2 / bits) ** (2 * differing))
    return int(expected + 2 * expected**0.5)


def signatures(text: Column, shingle_words: int) -> Column:
    """Struct of set size, set hash, band hashes and odd sketch of a text."""

    def signed(sets: list[np.ndarray]) -> pa.StructArray:
        hashes = minhashes(sets)
        band = np.arange(BANDS, dtype=np.uint64)
        keys = np.zeros((len(sets), BANDS), np.uint64) + band
        for i in range(ROWS):
            keys = mix(keys) + hashes[:, i::ROWS]
        full = np.array([len(s) > 0 for s in sets], bool)
        offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
        columns = {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_hash": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            "bands": pa.ListArray.from_arrays(offsets, mix(keys)[full].ravel().view(np.int64)),
        }
        columns |= {f"o{i}": pa.array(word) for i, word in enumerate(odd_sketches(hashes).T)}
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    @F.arrow_udf(_SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        # a slice's sets are dropped before the next slice is read
        return pa.concat_arrays([signed(sets) for sets in shingle_sets(utf8(texts), shingle_words)] or [signed([])])

    return sign(text)


def packed_sets(text: Column, shingle_words: int) -> Column:
    """A text's shingle set as sorted 64-bit values."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        slices = shingle_sets(utf8(texts), shingle_words)
        return pa.array([s.tobytes() for sets in slices for s in sets], pa.binary())

    return pack(text)


def alike(x: bytes, y: bytes, percent: int) -> bool:
    """Whether two packed sets have a Jaccard similarity of at least percent / 100."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.frombuffer(x + y, np.uint64))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _rows_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose class is in ``wanted``.

    Few classes need their text again. While their ids fit BROADCAST_IDS, they
    go to the texts; beyond it, texts and ids meet in a shuffle.
    """
    wanted = wanted.distinct().checkpoint()
    return texts.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, "class", "leftsemi")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([alike(x.as_py(), y.as_py(), percent) for x, y in zip(left, right)], pa.bool_())

    sets = _rows_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("class"))).select(
        "class", packed_sets(F.col("text"), shingle_words).alias("set")
    )
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .where(similar("set_a", "set_b"))
        .select("a", "b")
    )


class Block:
    """Members of one bucket, as collected by Spark: arrays of their classes, roots, bands, sketches and sets."""

    def __init__(self, members: pa.StructArray):
        column = lambda name: members.field(name).to_numpy(zero_copy_only=False)
        self.classes, self.roots, self.tested = column("class"), column("root"), column("tested")
        self.bands = members.field("bands").flatten().to_numpy(zero_copy_only=False).reshape(-1, BANDS)
        self.sketches = np.stack([column(f"o{i}") for i in range(SKETCH_WORDS)], axis=1).view(np.uint64)
        self.sets = members.field("set")


def candidates(x: Block, y: Block, bucket: int, centre_root: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in x and y of the pairs to compare, those of most similar sketches first.

    They are in different components and were not compared before. A pair
    counts in the first bucket that it shares, and once if neither member is
    in the centre's component.
    """
    found = []
    step = max(1, PAIRS_AT_ONCE // max(1, len(y.classes)))
    for at in range(0, len(x.classes), step):
        part = slice(at, at + step)
        bits = np.zeros((len(x.classes[part]), len(y.classes)), np.int16)
        for word in range(SKETCH_WORDS):
            bits += np.bitwise_count(x.sketches[part, word, None] ^ y.sketches[None, :, word])
        once = (y.roots == centre_root)[None, :] | (x.classes[part, None] < y.classes[None, :])
        new = (x.tested[part, None] != y.classes[None, :]) & (x.classes[part, None] != y.tested[None, :])
        i, j = np.nonzero((bits <= most) & (x.roots[part, None] != y.roots[None, :]) & once & new)
        first = x.bands[at + i, (x.bands[at + i] == y.bands[j]).argmax(axis=1)] == bucket
        found.append((at + i[first], j[first], bits[i[first], j[first]]))
    i, j, bits = map(np.concatenate, zip(*found))
    order = np.argsort(bits, kind="stable")
    return i[order], j[order]


def joining_links(x: Block, y: Block, bucket: int, centre_root: int, most: int, percent: int) -> list[tuple[int, int]]:
    """Confirmed links between members of two blocks, no more than it takes to join their components."""
    parent: dict[int, int] = {}

    def find(root: int) -> int:
        while (up := parent.get(root, root)) != root:
            root = up
        return root

    links = []
    for a, b in zip(*(places.tolist() for places in candidates(x, y, bucket, centre_root, most))):
        left, right = find(int(x.roots[a])), find(int(y.roots[b]))
        if left != right and alike(x.sets[a].as_py(), y.sets[b].as_py(), percent):
            parent[left] = right
            links.append((int(x.classes[a]), int(y.classes[b])))
    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns the rows of ``docs`` in a struct column ``doc`` with n_shingles,
    component_id (the smallest id reachable over links) and first_copy (true
    on one row of each component). Columns of any name may be in ``docs``.
    Null texts and texts without words have no shingles, link with nothing
    and are each their own component. Rows that repeat an id are documents of
    their own. Null ids count only where a component has no other.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        release_shuffles(spark)
        return spark.read.parquet(f"{run}/{name}")

    rows = docs.select(F.struct("*").alias("doc"))
    signed = stored(
        rows.select("doc", signatures(F.col("doc")[text_col], shingle_words).alias("s")).select(
            "doc", "s.*", F.monotonically_increasing_id().alias("row")
        ),
        "signed",
    )
    filled = signed.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_hash").agg(
            F.min("row").alias("class"),
            F.min(f"doc.{id_col}").alias("first_id"),
            F.coalesce(F.min_by("row", f"doc.{id_col}"), F.min("row")).alias("first_row"),
        ),
        "classes",
    )
    sketch = [f"o{i}" for i in range(SKETCH_WORDS)]
    own = stored(
        filled.select(F.col("row").alias("class"), "n_shingles", "bands", *sketch).join(
            classes.select("class"), "class", "leftsemi"
        ),
        "signatures",
    )
    sketches = own.select("class", F.struct(*sketch).alias("sketch"))
    texts = signed.select(F.col("row").alias("class"), F.col("doc")[text_col].alias("text"))
    members = own.select(F.explode("bands").alias("bucket"), "class", "n_shingles")
    most = most_differing_bits(percent / 100)

    centres = (
        members.groupBy("bucket")
        .agg(
            F.min_by("class", F.xxhash64("class", "bucket")).alias("centre"),
            F.count("*").alias("size"),
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
        )
        .where("size > 1")
    )
    shared = stored(members.join(centres, "bucket").drop("size", "n_shingles"), "shared")

    # each class with the centre most like it
    differing = sum(F.bit_count(F.col(f"sketch_a.{o}").bitwiseXOR(F.col(f"sketch_b.{o}"))) for o in sketch)
    best = (
        shared.where("class != centre")
        .select(F.col("class").alias("a"), F.col("centre").alias("b"))
        .distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .select("a", "b", differing.alias("bits"))
        .where(F.col("bits") <= most)
        .groupBy("a")
        .agg(F.min_by("b", "bits").alias("b"))
    )
    best = stored(best, "best")
    links = stored(_confirmed(best, texts, shingle_words, percent), "links")
    roots = connected_components(links)

    def root_of(name: str, frame: DataFrame, to: str) -> DataFrame:
        found = roots.select(F.col("node").alias(name), F.col("root").alias(to))
        return frame.join(found, name, "left").withColumn(to, F.coalesce(to, name))

    # buckets that still hold several components, in blocks of bounded size
    rooted = stored(root_of("centre", root_of("class", shared, "root"), "centre_root"), "rooted")
    outside = rooted.where("root != centre_root")
    mixed = rooted.join(outside.select("bucket").distinct(), "bucket", "leftsemi")
    traits = own.join(best.select(F.col("a").alias("class"), F.col("b").alias("tested")), "class", "left").select(
        "class", F.coalesce("tested", F.lit(-1)).alias("tested"), "bands", *sketch
    )

    def meetings(members: DataFrame, others: DataFrame, described: DataFrame) -> DataFrame:
        """Every block of members with every block of others in the same bucket."""

        def blocks(frame: DataFrame, name: str) -> DataFrame:
            return (
                frame.join(described, "class")
                .groupBy("bucket", "centre_root", F.pmod(F.xxhash64("class"), "blocks").alias("block"))
                .agg(F.collect_list(F.struct("class", "root", "tested", "bands", *sketch, "set")).alias(name))
                .drop("block")
            )

        return blocks(members, "x").join(blocks(others, "y").drop("centre_root"), "bucket")

    def block_pairs(*columns: pa.Array) -> Iterator[tuple[Block, Block, int, int]]:
        for x, y, bucket, centre_root in zip(*columns):
            yield Block(x.values), Block(y.values), bucket.as_py(), centre_root.as_py()

    @F.arrow_udf("array<long>")
    def to_compare(x: pa.Array, y: pa.Array, bucket: pa.Array, centre_root: pa.Array) -> pa.Array:
        found = []
        for left, right, *place in block_pairs(x, y, bucket, centre_root):
            i, j = candidates(left, right, *place, most)
            found.append(np.unique(np.concatenate([left.classes[i], right.classes[j]])))
        return pa.array(found, pa.list_(pa.int64()))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def join_blocks(x: pa.Array, y: pa.Array, bucket: pa.Array, centre_root: pa.Array) -> pa.Array:
        found = [joining_links(*pair, most, percent) for pair in block_pairs(x, y, bucket, centre_root)]
        links = [[{"a": a, "b": b} for a, b in pairs] for pairs in found]
        return pa.array(links, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    # sketches alone tell which members need their full sets, and in which bucket
    sketched = traits.withColumn("set", F.lit(None).cast("binary"))
    place = ["x", "y", "bucket", "centre_root"]
    compared = stored(
        meetings(outside, mixed, sketched).select("bucket", F.explode(to_compare(*place)).alias("class")).distinct(), "compared"
    )
    full = stored(
        traits.join(_rows_of(texts, compared.select("class")), "class").select(
            *traits.columns, packed_sets(F.col("text"), shingle_words).alias("set")
        ),
        "sets",
    )
    chosen = [frame.join(compared, ["bucket", "class"], "leftsemi") for frame in (outside, mixed)]
    rest = meetings(*chosen, full).select(F.inline(join_blocks(*place)))
    roots = connected_components(links.union(stored(rest, "links-rest")))

    grouped = root_of("class", classes, "root")
    firsts = grouped.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.coalesce(F.min_by("first_row", "first_id"), F.min("first_row")).alias("first_row"),
    )
    grouped = grouped.drop("first_row").join(firsts, "root").select("set_hash", "component_id", "first_row")
    has_words = F.col("n_shingles") > 0
    return signed.join(grouped, "set_hash", "left").select(
        "doc",
        "n_shingles",
        F.when(has_words, F.col("component_id")).otherwise(F.col(f"doc.{id_col}")).alias("component_id"),
        F.when(has_words, F.col("row") == F.col("first_row")).otherwise(True).alias("first_copy"),
    )
