"""Quality rules as a short-circuit cascade.

Each rule rejects a text by one of its measures. What a rule costs and how
much it rejects is estimated on a sample; the cascade then runs the rules
that reject most per second first, and measures no more of a text once one
of them has rejected it. The order changes the work, not the verdict.
"""

from __future__ import annotations

import functools
import operator
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.shingles import WordHashes, window_hashes

REPEAT_WINDOW = 8
SAMPLE_ROWS = 500  # documents on which the rules' costs are estimated
_NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
_CONTINUES = bytes(range(0x80, 0xC0))


class Measures:
    """Measures of one UTF-8 text, each computed when first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @functools.cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @functools.cached_property
    def n_words(self) -> int:
        return len(self.words)

    @functools.cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).translate(None, _CONTINUES))

    @functools.cached_property
    def n_symbols(self) -> int:
        """Characters of mark-up and junk: # * $ % & | < >"""
        return len(self.text.translate(None, _NOT_SYMBOLS))

    @functools.cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.split(b"\n") if line.strip())

    @functools.cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @functools.cached_property
    def n_repeat_words(self) -> int:
        """Words inside 8-word windows that the text holds more than once."""
        if self.n_words <= REPEAT_WINDOW:
            return 0
        hashes = WordHashes()
        words = np.fromiter(map(hashes.__getitem__, self.words), np.uint64, self.n_words)
        windows = window_hashes(words, REPEAT_WINDOW)
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        starts = np.concatenate([order[1:][equal], order[:-1][equal]])
        if not len(starts):
            return 0
        change = np.zeros(self.n_words + 1, np.int64)
        starts = np.unique(starts)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + REPEAT_WINDOW, -1)
        return int((np.cumsum(change) > 0).sum())

    @functools.cached_property
    def n_stutters(self) -> int:
        """Words that equal the word before."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @functools.cached_property
    def n_exclaimed(self) -> int:
        """Double exclamation marks."""
        return self.text.count(b"!!")


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


#: Bounds on what web corpora call low quality: stubs, loops, boilerplate, tables and shouting.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("stuttering", lambda m: 5 * m.n_stutters > m.n_words),
    Rule("exclamations", lambda m: 10 * m.n_exclaimed > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
)


def sampled_order(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> tuple[int, ...]:
    """Indexes of the rules by falling share of rejected texts per second; it decides only in which order they run.

    About SAMPLE_ROWS rows from all over the table are tried where they lie,
    so the order fits tables sorted by source and no text leaves its task.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = [0] * len(rules), [0.0] * len(rules)
        for batch in batches:
            sample = batch.column(0).to_pylist()
            for i, rule in enumerate(rules):
                texts = [Measures(text) for text in sample]
                for text in texts:
                    text.words  # every rule needs the words, so no rule is charged for them
                began = time.perf_counter()
                rejected[i] += sum(map(rule.rejects, texts))
                seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rules)), pa.int64()), pa.array(rejected, pa.int64()), pa.array(seconds, pa.float64())],
            names=["rule", "rejected", "seconds"],
        )

    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = docs.select(F.col(text_col).cast("binary")).sample(share, seed=1)
    tried = sample.mapInArrow(trial, "rule long, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected"), F.sum("seconds"))
    worth = {rule: rejected / (seconds + 1e-9) for rule, rejected, seconds in tried.collect()}
    return tuple(sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i)))


def first_failure(text: Column, order: Sequence[int], rules: Sequence[Rule] = RULES) -> Column:
    """Name of the first rule of the cascade that rejects the text; null if all pass. A null text has no words."""
    ordered = [rules[i] for i in order]

    @F.arrow_udf("string")
    def judge(texts: pa.Array) -> pa.Array:
        judged = (Measures(text) for text in texts.cast(pa.binary()).to_pylist())
        return pa.array([next((r.name for r in ordered if r.rejects(m)), None) for m in judged], pa.string())

    return judge(text)


MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judged_measures(text: Column, order: Sequence[int], rules: Sequence[Rule] = RULES) -> Column:
    """Struct of MEASURED and failed_rule; a measure that the cascade needed is not computed again."""
    ordered = [rules[i] for i in order]

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURED) + ", failed_rule: string>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()).to_pylist():
            m = Measures(text)
            failed = next((r.name for r in ordered if r.rejects(m)), None)
            rows.append((*(getattr(m, name) for name in MEASURED), failed))
        columns = list(zip(*rows)) or [()] * (len(MEASURED) + 1)
        types = [pa.int64()] * len(MEASURED) + [pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=[*MEASURED, "failed_rule"]
        )

    return measure(text)


def passing(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that no rule rejects, with their columns as they were."""
    return docs.where(first_failure(F.col(text_col), sampled_order(docs, text_col, rules), rules).isNull())
