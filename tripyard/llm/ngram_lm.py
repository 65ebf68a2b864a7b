"""Score documents with a word bigram model kept in Elias-Fano tries.

The trie's first level holds words, its second level the contexts in which
each word was seen, with quantised smoothed probabilities. A trie over a
whole corpus fits no machine, so it is split by word: one shuffle brings all
uses of a word, in training and in scored documents alike, to the trie that
knows it. Words too frequent for one shard are split further by context.
What a shard can't know of a context, its count, is added where the context
itself is looked up: log probabilities are sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.monotone import MonotoneList
from tripyard.llm.shingles import WordHashes, ascii_words, mix, utf8
from tripyard.session import ensure_checkpoint_dir

END = b""  # no word is empty
TEXT_BYTES = 8 << 20  # of documents whose words travel together
SHARD_TOKENS = 2_000_000
FREQUENT = 1000  # a word with more than 1 / FREQUENT of all tokens is split by context
CONTEXT_WEIGHT = 20.0  # tokens of context at which bigrams count as much as single words
_STEPS = 65_535  # of the quantised log probabilities


class Bundle:
    """Tokens of some documents: word and context hashes, and the document of each. Training documents come first."""

    def __init__(self, texts: list[bytes | None], training: np.ndarray):
        self.order = np.argsort(~training, kind="stable")
        self.n_training = int(training.sum())
        hashes = WordHashes()
        split = [[*ascii_words(texts[i]), END] for i in self.order.tolist()]
        self.lengths = np.array([len(words) for words in split], np.int64)
        self.words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(split)), np.uint64, int(self.lengths.sum()))
        self.documents = np.repeat(np.arange(len(split), dtype=np.uint32), self.lengths)
        self.end = np.uint64(hashes[END])

    def contexts(self) -> np.ndarray:
        """32-bit hashes of the words before; the end of one document stands before the next."""
        return (np.append(self.end, self.words[:-1]) >> np.uint64(32)).astype(np.uint32)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Bundle, pa.RecordBatch]]:
    """Bundles of about TEXT_BYTES from batches with the columns text and training."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + TEXT_BYTES)))
            part = batch.slice(start, stop - start)
            training = part.column("training").to_numpy(zero_copy_only=False).astype(bool)
            yield Bundle(utf8(part.column("text")), training), part
            start = stop


def word_counts(docs: DataFrame) -> DataFrame:
    """(word hash, count) over the training documents of (text, training)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, _ in _bundles(batches):
            trained = bundle.words[: int(bundle.lengths[: bundle.n_training].sum())]
            words, counts = np.unique(trained, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return docs.select("text", "training").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Totals:
    """What every shard must know of the corpus: a handful of sums and the counts of at most FREQUENT words."""

    def __init__(self, counts: DataFrame):
        counts = counts.checkpoint()
        sums = counts.agg(F.sum("count"), F.count("*"), F.count(F.when(F.col("count") == 1, 1))).first()
        self.tokens, self.distinct, once = sums[0] or 0, sums[1], sums[2]
        self.frequent = dict(map(tuple, counts.where(F.col("count") > self.tokens / FREQUENT).collect()))
        # words never seen share the probability that words seen once have together (Good-Turing)
        self.unseen = (once + 1) / (self.tokens + 2)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of single words by their counts."""
        return np.where(counts > 0, (1 - self.unseen) * counts / max(1, self.tokens), self.unseen)


class Trie:
    """Words, and the contexts each was seen in with a quantised log10 of its weight there."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, totals: Totals):
        """Of training tokens, in any order."""
        distinct, number, counts = np.unique(words, return_inverse=True, return_counts=True)
        frequent = [(i, c) for i, w in enumerate(distinct.view(np.int64).tolist()) if (c := totals.frequent.get(w))]
        for i, c in frequent:
            counts[i] = c
        self.totals, self.counts = totals, counts
        self.words = MonotoneList(distinct)
        seen, times = np.unique((number.astype(np.uint64) << np.uint64(32)) | contexts, return_counts=True)
        self.contexts = MonotoneList(seen)
        owners = (seen >> np.uint64(32)).astype(np.int64)
        weights = np.log10(times + CONTEXT_WEIGHT * totals.probability(counts[owners]))
        self.low = float(weights.min()) if len(weights) else 0.0
        self.step = max(1e-9, (float(weights.max()) - self.low) / _STEPS) if len(weights) else 1.0
        self.weights = np.round((weights - self.low) / self.step).astype(np.uint16)

    def look_up(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each word, and log10 of its weight in its context."""
        order = np.argsort(words, kind="stable")
        number = np.empty(len(words), np.int64)
        number[order] = self.words.find(words[order])
        counts = np.where(number >= 0, np.append(self.counts, 0)[number], 0)
        if self.totals.frequent:
            for i in np.flatnonzero((number < 0) & np.isin(words.view(np.int64), list(self.totals.frequent))).tolist():
                counts[i] = self.totals.frequent[int(words[i : i + 1].view(np.int64)[0])]
        weights = np.log10(CONTEXT_WEIGHT * self.totals.probability(counts))
        known = np.flatnonzero(number >= 0)
        keys = (number[known].astype(np.uint64) << np.uint64(32)) | contexts[known]
        order = np.argsort(keys, kind="stable")
        at = self.contexts.find(keys[order])
        hit = at >= 0
        weights[known[order[hit]]] = self.low + self.step * self.weights[at[hit]]
        return counts, weights


_PARCEL = "shard long, bundle long, training int, words binary, runs binary, contexts binary, documents binary"
_SCORES = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every document under a bigram model of those that ``training`` selects.

    Words are lower-cased (A-Z), split at ASCII white space and followed by
    one end token. Returns the id, held_out, n_tokens, n_known (tokens that
    occur in training), train_tokens, base_score (single words with one added
    to each count) and score. Null and empty texts are the end token alone;
    where ``training`` is null the document is in training. Without training
    documents every token is unseen. Repeated ids are documents of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(training, F.lit(True)).alias("training")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    totals = Totals(word_counts(rows))
    shards = max(1, -(-totals.tokens // SHARD_TOKENS))
    frequent = np.array(list(totals.frequent), np.int64)

    def parcel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per bundle and shard with its tokens, and one with the bundle's ids under a shard of its own."""
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 30
        names = [field.split()[0] for field in _PARCEL.split(", ")] + ["ids", "lengths"]
        kinds = [pa.int64(), pa.int64(), pa.int32()] + [pa.binary()] * 4
        for bundle, part in _bundles(batches):
            contexts = bundle.contexts()
            spread = np.where(np.isin(bundle.words.view(np.int64), frequent), mix(bundle.words + contexts), bundle.words)
            shard = (mix(spread) % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((bundle.words, shard))
            ends = np.searchsorted(shard[order], np.arange(shards + 1))
            ids = part.column("id").take(pa.array(bundle.order))
            about = [-1 - number, number, bundle.n_training, b"", b"", b"", b""]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), x) for x in (ids, pa.array(bundle.lengths))]
            yield pa.RecordBatch.from_arrays([*(pa.array([v], t) for v, t in zip(about, kinds)), *lists], names)
            for k in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[k] : ends[k + 1]]
                words, runs = np.unique(bundle.words[own], return_counts=True)
                row = [k, number, bundle.n_training, words.tobytes(), runs.astype(np.uint32).tobytes()]
                row += [contexts[own].tobytes(), bundle.documents[own].tobytes()]
                empty = [pa.nulls(1, x.type) for x in lists]
                yield pa.RecordBatch.from_arrays([*(pa.array([v], t) for v, t in zip(row, kinds)), *empty], names)
            number += 1

    end = np.uint64(WordHashes()[END])
    sums = "bundle long, training int, documents binary, known binary, base binary, score binary"

    def look_up(parcels: pa.Table) -> pa.Table:
        """Build the shard's trie from its training tokens and sum up all its tokens by document."""
        rows = parcels.to_pylist()
        names = [field.split()[0] for field in sums.split(", ")] + ["ids", "lengths"]
        if rows[0]["shard"] < 0:
            empty = [pa.nulls(len(rows), pa.binary())] * 4
            columns = [parcels["bundle"], parcels["training"], *empty, parcels["ids"], parcels["lengths"]]
            return pa.table(columns, names)
        read = lambda name, kind: [np.frombuffer(row[name], kind) for row in rows]
        words = np.concatenate([np.repeat(w, n) for w, n in zip(read("words", np.uint64), read("runs", np.uint32))])
        contexts, documents = read("contexts", np.uint32), read("documents", np.uint32)
        trained = np.concatenate([d < row["training"] for d, row in zip(documents, rows)])
        contexts = np.concatenate(contexts)
        trie = Trie(words[trained], contexts[trained], totals)
        counts, weights = trie.look_up(words, contexts)
        # each word but the end is also the context of the next one
        weights -= np.where(words == end, 0, np.log10(counts + CONTEXT_WEIGHT))
        base, at, out = np.log10(counts + 1), 0, []
        for own, row in zip(documents, rows):
            part = slice(at, at + len(own))
            distinct, number = np.unique(own, return_inverse=True)
            known, low, high = (np.bincount(number, x[part]) for x in (counts > 0, base, weights))
            out.append((row["bundle"], row["training"], distinct.tobytes(), known.astype(np.uint32).tobytes(), low.tobytes(), high.tobytes()))
            at += len(own)
        kinds = [pa.int64(), pa.int32()] + [pa.binary()] * 4
        empty = [pa.nulls(len(rows), parcels.schema.field(name).type) for name in ("ids", "lengths")]
        return pa.table([*(pa.array(c, t) for c, t in zip(zip(*out), kinds)), *empty], names)

    def add_up(parts: pa.Table) -> pa.Table:
        about = next(i for i, x in enumerate(parts["ids"]) if x.is_valid)
        ids, lengths = parts["ids"][about].values, parts["lengths"][about].values.to_numpy()
        known, base, full = (np.zeros(len(ids)) for _ in range(3))
        for row in parts.drop_columns(["ids", "lengths"]).to_pylist():
            if row["documents"] is not None:
                at = np.frombuffer(row["documents"], np.uint32)
                known[at] += np.frombuffer(row["known"], np.uint32)
                base[at] += np.frombuffer(row["base"])
                full[at] += np.frombuffer(row["score"])
        first = np.log10(trained_documents + CONTEXT_WEIGHT)  # the context before the first word
        columns = {
            id_col: ids,
            "held_out": np.arange(len(ids)) >= parts["training"][0].as_py(),
            "n_tokens": lengths,
            "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(ids), totals.tokens, np.int64),
            "base_score": base - lengths * np.log10(totals.tokens + totals.distinct + 1),
            "score": full - first,
        }
        return pa.table(columns)

    trained_documents = totals.frequent.get(int(end.view(np.int64)), 0) or rows.where("training").count()
    extra = f", ids array<{id_type}>, lengths array<long>"
    parcels = rows.mapInArrow(parcel, _PARCEL + extra)
    summed = parcels.groupBy("shard").applyInArrow(look_up, sums + extra)
    return summed.groupBy("bundle").applyInArrow(add_up, f"`{id_col}` {id_type}, {_SCORES}")
