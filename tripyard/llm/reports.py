"""The operators of this package applied to whole tables, with production settings.

Each job is a function of (spark, tables_dir) that reads ``documents``,
``pages``, ``embeddings`` or ``benchmark`` below ``tables_dir`` and returns one row per
input row, piece or result, with digests in place of long outputs so that
results of different runs and systems can be compared.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    byte_bpe,
    decontamination,
    html_text,
    importance_sampling,
    license_scan,
    near_dedup,
    ngram_lm,
    packing,
    pii,
    quality_rules,
    topk_search,
    vector_codes,
    warc,
)
from tripyard.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    ranks = byte_bpe.read_ranks()
    encoded = _table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(spark, F.col("ids"), ranks).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), packing.read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document by 4-word shingles of similarity 0.8 and more."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_dedup.near_duplicates(docs, shingle_words=4)
    return found.select(
        "doc.doc_id", "n_shingles", "component_id", F.col("doc.doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    templates = license_scan.PHRASES + license_scan.NOTICES
    found = license_scan.find_spans(_table(spark, tables_dir, "documents"), templates)
    label = F.array(*(F.lit(t.label) for t in templates))
    base = F.filter("spans", lambda s: s["template"] < len(license_scan.PHRASES))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.get(label, s["template"])))), ",")

    starts = F.transform(base, lambda s: s["first_word"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = _table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return texts.select("*", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", topk_search.whole_numbers(F.col("embedding")).alias("vector")
    )
    return topk_search.search(vectors, F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    docs = _table(spark, tables_dir, "documents")
    judged = docs.select("doc_id", quality_rules.judged_measures(F.col("text"), quality_rules.sampled_order(docs)).alias("m"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "m.*").select(
        "doc_id",
        *quality_rules.MEASURED,
        base_failed.alias("base_failed"),
        (~base_failed & F.col("failed_rule").isNull()).alias("kept"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by checksum of the id, is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    return ngram_lm.score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = pii.with_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind))

    kinds = F.array(*map(F.lit, pii.KINDS))
    ordered = F.array_sort(
        F.transform(
            F.concat("strict_spans", "added_spans"),
            lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("order"), s["start"], s["end"], s["kind"]),
        )
    )
    return found.select(
        "doc.doc_id",
        *(count(kind).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(places(F.col("strict_spans")), 256).alias("base_sha256"),
        places(ordered).alias("spans"),
    )


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back in order of URL."""
    path = f"{new_run_dir(spark, 'warc')}/archives"
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "record_offset"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of ten words, or whole shorter items, of the benchmark."""
    docs, items = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_benchmark_passages(docs, items)
    n_hit = decontamination.words_hit(F.col("hits"))
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words and more, by likeness to the benchmark's words."""
    docs, items = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance_sampling.resample(docs, items)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in 16 bytes, with its error and that of all embeddings of its label."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", "label", vector_codes.whole_components(F.col("embedding")).alias("vector")
    )
    coded, books = vector_codes.compress(vectors, "vec_id", "vector")
    entries = ",".join(str(int(x)) for x in books.ravel())
    by_label = coded.groupBy(F.col("source.label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("source.label").eqNullSafe(F.col("of_label"))).select(
        "source.vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )
