"""Find licence phrases and notices in documents by diagonal voting.

Every rolling word k-gram of a document is joined with the places of equal
k-grams in the templates. A copy of a template puts its matches on one
diagonal (place in the document minus place in the template), so counting by
diagonal finds it; inserted or missing words shift a copy to neighbouring
diagonals, which are merged. A span counts if it holds enough of its template.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.shingles import WordHashes, window_hashes

PHRASE_WORDS, NOTICE_WORDS = 2, 5  # k of the k-grams
NEIGHBOURS = 5  # words by which one insertion or omission may shift a copy


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    notice: bool = False  # a notice may be altered; a phrase must stand word for word
    least: float = 0.6  # share of a notice's k-grams that must be there


#: Names of licences as they stand in running text.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
#: Further names, and opening passages of the notices that the licences ask to be included.
NOTICES = (
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        True,
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        True,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        True,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        True,
    ),
)

# A-Z to a-z; digits, a-z and everything beyond ASCII stay; the rest separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def licence_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_FOLD).split() if text else []


def _grams(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    return window_hashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), size).view(np.int64)


def _document_grams(text: Column) -> Column:
    """Struct of n_words and, for each gram size, the hashes of all k-grams; size 0 stands for the document itself."""
    gram = pa.struct([("size", pa.int32()), ("hashes", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_words: long, grams: array<struct<size: int, hashes: array<long>>>>")
    def roll(texts: pa.Array) -> pa.Array:
        hashes, counts, lists, sizes = WordHashes(), [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = licence_words(text)
            counts.append(len(words))
            own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            lists.append(np.zeros(1, np.int64))
            lists += [window_hashes(own, k).view(np.int64) for k in (PHRASE_WORDS, NOTICE_WORDS)]
            sizes += [0, PHRASE_WORDS, NOTICE_WORDS]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
        values = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *lists]))
        grams = pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), values], fields=list(gram))
        per_document = pa.ListArray.from_arrays(np.arange(0, 3 * len(counts) + 1, 3, dtype=np.int32), grams)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), per_document], names=["n_words", "grams"])

    return roll(text)


def find_spans(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document its id, n_words and spans: array of (template, first_word, last_word, share).

    ``template`` is the template's index, words count from 0, and share is the
    part of the template's k-grams that the span holds. Documents without a
    licence, null and empty texts have no spans. Rows that repeat an id are
    documents of their own.
    """
    spark = docs.sparkSession
    hashes, places, bounds = WordHashes(), [(0, 0, -1, 0)], []
    for i, template in enumerate(templates):
        words = licence_words(template.text.encode())
        size = NOTICE_WORDS if template.notice else PHRASE_WORDS
        grams = _grams(words, size, hashes).tolist()
        places += [(size, gram, i, at) for at, gram in enumerate(grams)]
        bounds.append((i, len(grams), len(words), template.least if template.notice else 1.0, template.notice))
    # a few thousand rows at most: the templates' words
    grams = F.broadcast(spark.createDataFrame(places, "size int, gram long, template int, place int"))
    bounds = F.broadcast(spark.createDataFrame(bounds, "template int, n_grams int, template_words int, least double, notice boolean"))

    rolled = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), _document_grams(F.col(text_col)).alias("d")
    )
    votes = (
        rolled.select("id", "row", "d.n_words", F.inline("d.grams"))
        .select("id", "row", "n_words", "size", F.posexplode("hashes").alias("at", "gram"))
        .join(grams, ["size", "gram"])
        .groupBy("row", "id", "n_words", "template", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high"))
        .join(bounds, "template", "left")
    )
    # full copies of phrases stand alone; diagonals of an altered notice join the one before if it is near
    ordered = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(~F.col("notice") | (F.col("diagonal") - F.lag("diagonal").over(ordered) > NEIGHBOURS), F.lit(True))
    spans = (
        votes.where(F.col("notice").isNull() | F.col("notice") | (F.col("votes") == F.col("n_grams")))
        .withColumn("span", F.sum(apart.cast("int")).over(ordered))
        .groupBy("row", "id", "n_words", "template", "span")
        .agg(
            F.min(F.col("diagonal") + F.col("low")).alias("first_word"),
            F.max(F.col("diagonal") + F.col("high") + F.col("template_words") - F.col("n_grams")).alias("last_word"),
            F.least(F.lit(1.0), F.sum("votes") / F.first("n_grams")).alias("share"),
            F.first("least").alias("least"),
        )
    )
    found = F.when(F.col("share") >= F.col("least"), F.struct("template", "first_word", "last_word", "share"))
    return spans.groupBy("row", "id", "n_words").agg(F.array_sort(F.collect_list(found)).alias("spans")).select(
        F.col("id").alias(id_col), "n_words", "spans"
    )
