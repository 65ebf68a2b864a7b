"""Decontamination, resampling and vector codes against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tripyard.llm import decontamination, importance_sampling, reports, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed: int, length: int, distinct: int = 12) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"W{i}" for i in rng.integers(0, distinct, length))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Texts of few distinct words, so that hashes repeat; some hold whole or cut benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(i, prose(100 + i, 10 + i)) for i in range(12)]
    items += [(20, "Élan vital!"), (21, "one"), (22, None), (23, ""), (24, items[0][1]), (None, prose(1, 11)), (0, items[3][1])]
    texts = [None, "", " .,; ", "One", "élan-VITAL élan", prose(7, 3000, 2), prose(8, 60)]
    texts += [f"{prose(i, 15)} {text}. {prose(i, 9)}" for i, text in items if text and i is not None]
    texts += [" ".join(items[5][1].split()[:cut]) for cut in (9, 10, 11)] + [items[9][1]] * 2
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, texts[8], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, item string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def leaks(text: str | None, items) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        starts = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
        hit.update(j for i in starts for j in range(i, i + size))
        if starts and item is not None:
            found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def test_every_shared_passage_is_found(spark, tables):
    folder, docs, items = tables
    found = Counter(map(tuple, reports.benchmark_leaks(spark, folder).collect()))
    assert found == Counter((i, *leaks(text, items)) for i, text, _ in docs)
    assert sum(n for row, n in found.items() if row[-1]) > 10


def test_decontamination_beyond_the_broadcast_bound(spark, tables, monkeypatch):
    folder, docs, items = tables
    monkeypatch.setattr(decontamination, "BROADCAST_FINGERPRINTS", 0)
    assert Counter(map(tuple, reports.benchmark_leaks(spark, folder).collect())) == Counter(
        (i, *leaks(text, items)) for i, text, _ in docs
    )


def test_decontamination_of_empty_tables(spark, tables):
    docs, items = (spark.read.parquet(f"{tables[0]}/{name}.parquet") for name in ("documents", "benchmark"))
    assert decontamination.find_benchmark_passages(docs.where("false"), items).collect() == []
    rows = decontamination.find_benchmark_passages(docs, items.where("false")).collect()
    assert len(rows) == docs.count() and not any(row.hits for row in rows)


def sample(docs, items, buckets=10_000) -> list[tuple]:
    def features(rows):
        return Counter(zlib.crc32(w.encode()) % buckets for _, text, *_ in rows for w in words_of(text))

    s, t = features(docs), features(items)
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * all_s / ((s[b] + 1.0) * all_t)))
    scored = []
    for at, (i, text, _) in enumerate(docs):
        words = words_of(text)
        weight = sum(gain(zlib.crc32(w.encode()) % buckets) for w in words)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((row for row in scored if row[1] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row: at + 1 for at, row in enumerate(eligible[: len(eligible) * 10 // 100])}
    return [(*row, ranks.get(row)) for row in scored]


@pytest.mark.parametrize("sorted_at_once", [100_000, 3])
def test_resampling_equals_a_full_sort(spark, tables, tmp_path, monkeypatch, sorted_at_once):
    monkeypatch.setattr(importance_sampling, "SORTED_AT_ONCE", sorted_at_once)
    docs = [(i, text, x) for i, text, x in tables[1][:-1]] + [(1000 + i, prose(i, 15 + i % 40), "x") for i in range(300)]
    spark.createDataFrame(docs, "doc_id long, text string, item string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables[0]}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = reports.benchmark_like_sample(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(sample(docs, tables[2]), key=str)
    assert sum(row["rank"] is not None for row in found) > 20


def test_the_highest_rows_among_many_ties(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "SORTED_AT_ONCE", 5)
    rows = [(at % 3, at // 10, at) for at in range(200)]
    frame = spark.createDataFrame(rows, "score long, id long, row long").repartition(4)
    order = [("score", True), ("id", False), ("row", False)]
    for count in (0, 1, 66, 67, 130, 200):
        found = importance_sampling.highest(frame, count, order).collect()
        assert sorted(map(tuple, found)) == sorted(sorted(rows, key=lambda r: (-r[0], r[1], r[2]))[:count])


def test_resampling_of_odd_tables(spark, tables):
    docs, items = (spark.read.parquet(f"{tables[0]}/{name}.parquet") for name in ("documents", "benchmark"))
    assert importance_sampling.resample(docs.where("false"), items).collect() == []
    unnamed = docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")
    drawn = importance_sampling.resample(unnamed, items.where("false"), percent=50).where("rank IS NOT NULL").collect()
    assert sorted(row["rank"] for row in drawn) == list(range(1, len(drawn) + 1)) and drawn
    pairs = importance_sampling.resample(docs, items, longest=2).where("doc_id = 6").first()
    assert pairs.n_features == 60 + 59


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    width = vectors.shape[1] // parts
    books, codes, error = [], [], np.zeros(len(vectors), np.int64)
    for p in range(parts):
        own = vectors[:, p * width : (p + 1) * width]
        book = own[:entries].copy()
        for step in range(rounds + 1):
            far = ((own[:, None, :] - book[None]) ** 2).sum(axis=2)
            nearest = far.argmin(axis=1)
            if step < rounds:
                for e in np.unique(nearest):
                    book[e] = own[nearest == e].sum(axis=0) // (nearest == e).sum()
        books.append(book), codes.append(nearest)
        error += far.min(axis=1)
    return np.array(books), np.array(codes).T, error


@pytest.mark.parametrize("rounds", [2, 6])
def test_codes_equal_full_comparisons(spark, rounds):
    """Small whole numbers, so that equal distances are common."""
    vectors = np.random.default_rng(3).integers(-4, 5, (700, 16))
    rows = [(i, "x", v.tolist()) for i, v in enumerate(vectors)] + [(5, "null", None), (9999, "short", [1] * 8)]
    frame = spark.createDataFrame(rows, "id long, codes string, vector array<int>").repartition(3)
    coded, books = vector_codes.compress(frame, "id", "vector", parts=4, entries=16, rounds=rounds)
    own_books, codes, error = plain_codes(vectors, 4, 16, rounds)
    assert (books == own_books).all()
    found = coded.orderBy("source.id").collect()
    assert [row.codes for row in found] == codes.tolist()
    assert [row.error for row in found] == error.tolist()


def test_codes_of_few_and_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [[(i * j % 7) / 9 - 0.3 for j in range(32)] for i in range(5)]
    rows = [(i, v, None if i % 2 else 1) for i, v in enumerate(good)]
    rows += [(7, None, 1), (8, [nan] * 32, 1), (9, [inf] * 32, 1), (10, [None] * 32, 1), (4, good[4], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = reports.embedding_codes(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [row.vec_id for row in found] == [0, 1, 2, 3, 4, 4]
    assert all(row.error == 0 and row.label_error == 0 and re.fullmatch("(0[0-4]){16}", row.code) for row in found)
    table.where("false").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert reports.embedding_codes(spark, f"{tmp_path}/none").collect() == []
