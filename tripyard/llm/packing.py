"""Pack tokenized documents into training sequences of fixed length.

Sum-of-squares online packing: each document goes to the fill level whose
choice keeps the sum of squared counts of partly filled windows smallest, so
no level piles up and windows close exactly. Each Spark task packs its own
documents; what is still open at its end is closed by cutting documents.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_WINDOWS = 2048  # partly filled windows a task holds before it closes them
TEXT_BYTES = 1 << 20  # of texts tokenized at once
KNOWN_WORDS = 500_000  # whose ids a worker remembers before it forgets those not in use
WORDS_TOGETHER = 500  # new words tokenized as one text
Piece = tuple[int, int, np.ndarray]  # row in its batch, start in its document, token ids


class Packer:
    """Places documents one by one; ``full`` collects windows (lists of pieces) that need no more."""

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)  # open windows of each fill level
        self.open: dict[int, list[list[Piece]]] = {}
        self.count = 0
        self.full: list[list[Piece]] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        """Cut whole windows off a long document and place the rest."""
        whole = len(ids) - len(ids) % self.window
        self.full += [[(key, at, ids[at : at + self.window])] for at in range(0, whole, self.window)]
        if size := len(ids) - whole:
            level = self._best_level(size)
            pieces = self._take(level) if level else []
            self._put(level + size, [*pieces, (key, whole, ids[whole:])])
            if self.count >= OPEN_WINDOWS:
                self.close(keep_last=True)

    def _best_level(self, size: int) -> int:
        """The level (0: a new window) whose change of the sum of squares is least; the fullest of equal ones."""
        before = self.levels[: self.window - size + 1]
        change = 2 * (self.levels[size:] - before)  # what the sum of squares grows by, less 2
        change[-1] = -2 * before[-1] - 1  # a full window leaves the sum
        change[before == 0] = self.window * OPEN_WINDOWS
        change[0] = 2 * self.levels[size] - 1
        return len(change) - 1 - int(change[::-1].argmin())

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.count -= 1
        return self.open[level].pop()

    def _put(self, level: int, pieces: list[Piece]) -> None:
        if level == self.window:
            self.full.append(pieces)
        else:
            self.levels[level] += 1
            self.count += 1
            self.open.setdefault(level, []).append(pieces)

    def close(self, keep_last: bool = False) -> None:
        """Fill the fullest windows with documents cut from the emptiest.

        At most one window's worth of tokens is left. It stays open, or ends
        as sequences whose lengths are powers of two and need no padding.
        """
        windows = [(level, pieces) for level, lists in sorted(self.open.items()) for pieces in lists]
        self.open, self.count, self.levels[:] = {}, 0, 0
        spare: list[Piece] = []
        first, last = 0, len(windows) - 1
        while first <= last:
            level, pieces = windows[last]
            last -= 1
            while level < self.window and (spare or first <= last):
                if not spare:
                    spare = list(windows[first][1])
                    first += 1
                level += self._move(spare, pieces, self.window - level)
            self._put(level, pieces)
        if spare:
            self._put(sum(len(ids) for _, _, ids in spare), spare)
        while self.count and not keep_last:
            level = int(np.flatnonzero(self.levels)[0])
            pieces = self._take(level)
            while level:
                part: list[Piece] = []
                size = 1 << (level.bit_length() - 1)
                while size > sum(len(ids) for _, _, ids in part):
                    self._move(pieces, part, size - sum(len(ids) for _, _, ids in part))
                self.full.append(part)
                level -= size

    @staticmethod
    def _move(source: list[Piece], target: list[Piece], room: int) -> int:
        key, start, ids = source.pop()
        target.append((key, start, ids[:room]))
        if len(ids) > room:
            source.append((key, start + room, ids[room:]))
        return min(room, len(ids))


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file (under 2 MB); by default the word-piece one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def marks_together() -> re.Pattern:
    """Finds a full stop or comma that the tokenizer may join with what stands before it.

    That is another mark, or a letter that ends in one once it is normalized and lower-cased, such as U+0130.
    """
    letters = (c for c in map(chr, range(128, 0x30000)) if c.isalnum())  # none beyond it changes
    marked = (c for c in letters if not unicodedata.normalize("NFC", c).lower()[-1].isalnum())
    return re.compile(rf"(?:[^\w\s]|[_{''.join(marked)}])[.,] ")


@functools.lru_cache(maxsize=1)
def word_tokens(content: str) -> WordTokens:
    """One per worker process, shared by its tasks."""
    return WordTokens(content)


class WordTokens:
    """Token ids of texts, word by word: for tokenizers that drop the spaces between words."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(content)
        self.model.encode_special_tokens = True
        self.known: dict[str, bytes] = {}  # word -> its ids, as little-endian unsigned 32-bit numbers
        self.ends_word = np.zeros(self.model.get_vocab_size(), bool)
        self.ends_word[[at for token, at in self.model.get_vocab().items() if token.endswith("</w>")]] = True

    @staticmethod
    def _words(text: str) -> list[str]:
        text = text.replace("\n", " ")
        if not marks_together().search(text):  # then a full stop or comma is a token of its own
            text = text.replace(". ", " . ").replace(", ", " , ")
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        split = [self._words(text) for text in texts]
        used = set().union(*split)
        new = used.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {word: self.known[word] for word in used.difference(new)}
        plain = [word for word in new if word.isalpha()]
        for at in range(0, len(plain), WORDS_TOGETHER):
            self._learn_together(plain[at : at + WORDS_TOGETHER])
        self._learn([word for word in new if word not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        encoded = self.model.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((word, np.array(found.ids, "<u4").tobytes()) for word, found in zip(words, encoded))

    def _learn_together(self, words: list[str]) -> None:
        """Encode words as one text and cut its ids where words end; no word is learnt if their number differs."""
        (found,) = self.model.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) == len(words):
            packed = ids.tobytes()
            self.known.update((word, packed[start:end]) for word, start, end in zip(words, [0, *ends], ends))


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = 4096, end_id: int = 2
) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences of at most ``window`` tokens.

    ``tokenizer`` is the content of a `tokenizers` file that drops white space. Returns one row per
    piece of a document: the document's id, start (its tokens before the
    piece), length, token_bytes (little-endian unsigned 32-bit ids),
    doc_tokens, sequence_id and offset in the sequence. Every token is in one
    piece. A sequence shorter than the window has a power of two as length. A
    null or empty text is its end token alone; rows that repeat an id are
    packed as documents of their own.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    id_type = docs.schema[id_col].dataType.simpleString()
    quoted = f"`{id_col.replace('`', '``')}`"
    schema = (
        f"{quoted} {id_type}, start long, length long, token_bytes binary, doc_tokens long, sequence_id long, offset long"
    )

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model = word_tokens(shared.value)
        packer, names, sizes = Packer(window), {}, {}
        end = np.uint32(end_id).astype("<u4").tobytes()
        task = TaskContext.get().partitionId() << 33
        sequence = seen = 0
        type_ = None

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in packer.full:
                offset = 0
                for key, start, ids in pieces:
                    rows.append((names[key], start, len(ids), ids.tobytes(), sizes[key], task + sequence, offset))
                    offset += len(ids)
                sequence += 1
            packer.full = []
            waiting = {key for lists in packer.open.values() for pieces in lists for key, _, _ in pieces}
            for held in (names, sizes):
                for key in held.keys() - waiting:
                    del held[key]
            columns = list(zip(*rows)) or [()] * 7
            types = [type_, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                [id_col, "start", "length", "token_bytes", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            type_ = batch.column(0).type
            texts: list[str] = []
            size = 0
            for i, (name, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                names[seen + len(texts)] = name
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size < TEXT_BYTES and i + 1 < batch.num_rows:
                    continue
                for tokens in model.encode(texts):
                    ids = np.frombuffer(tokens + end, "<u4")
                    sizes[seen] = len(ids)
                    packer.add(seen, ids)
                    seen += 1
                texts, size = [], 0
                yield finished()
        packer.close()
        if packer.full:
            yield finished()

    return docs.select(docs[quoted], text_col).mapInArrow(pack_task, schema)
