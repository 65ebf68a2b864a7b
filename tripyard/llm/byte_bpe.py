"""Byte-level BPE: encode texts to token ids by merge ranks, and decode ids to bytes.

The pieces of a batch of texts are laid out as rows of numpy matrices, one
matrix per length class. In each round every row merges its leftmost pair of
the lowest rank; ranks come from a hash table of token pairs, and finished
rows leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.shingles import mix

# The split pattern that belongs to the rank files. Letters are tried first, as most pieces are words; the apostrophe
# of a contraction is no letter or number, so the matches are the same.
PIECES = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
LONG_PIECE = 512  # bytes from which a piece is merged alone
BLOCK = 256  # pairs of a long piece whose lowest rank is kept
KNOWN_PIECES = 400_000  # remembered by a worker before it starts afresh
TEXT_BYTES = 4 << 20  # of texts encoded at once


class Ranks:
    """A rank file: token bytes and ranks, and the rank of each mergeable pair of tokens."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary())
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        left, right, rank = np.array(pairs or [(0, 0, NO_RANK)], np.int64).T
        keys = (left << 32) | right
        size = 1 << (4 * len(keys)).bit_length()
        self.mask = np.uint64(size - 1)
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NO_RANK, np.int32)
        self.probes = 0
        slots = mix(keys.view(np.uint64)) & self.mask
        waiting = np.arange(len(keys))
        while len(waiting):  # each free slot takes one of the pairs that want it, the others try the next
            self.probes += 1
            at = slots[waiting]
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[waiting[free]]
            placed = self.keys[at] == keys[waiting]
            self.values[at[placed]] = rank[waiting[placed]]
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + np.uint64(1)) & self.mask

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes; NO_RANK where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        slots = mix(keys.view(np.uint64)) & self.mask
        found = np.where(self.keys[slots] == keys, self.values[slots], NO_RANK)
        open_ = np.flatnonzero((found == NO_RANK) & (self.keys[slots] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + np.uint64(step)) & self.mask
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return found

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Token ids of each distinct piece."""
        done: dict[bytes, tuple[int, ...]] = {}
        classes: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece in self.ranks:
                done[piece] = (self.ranks[piece],)
            elif len(piece) >= LONG_PIECE:
                done[piece] = self._merge_long(piece)
            else:
                classes.setdefault((len(piece) + 3) // 4, []).append(piece)
        for width, members in classes.items():
            done.update(zip(members, self._merge_rows(members, 4 * width)))
        return done

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[tuple[int, ...]]:
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        lengths = np.array([len(p) for p in pieces])
        tokens = self.first[padded]
        tokens[np.arange(width) >= lengths[:, None]] = -1
        ranks = np.full((len(pieces), width), NO_RANK, np.int32)  # of the pair that starts at each place
        real = tokens[:, 1:] >= 0
        ranks[:, :-1][real] = self.of_pairs(tokens[:, :-1][real], tokens[:, 1:][real])
        rows, out = np.arange(len(pieces)), [()] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            going = lowest != NO_RANK
            for row, ids in zip(rows[~going].tolist(), tokens[~going].tolist()):
                out[row] = tuple(ids[: ids.index(-1)] if ids[-1] == -1 else ids)
            rows, tokens, ranks, at, lowest = rows[going], tokens[going], ranks[going], at[going], lowest[going]
            if not len(rows):
                break
            each = np.arange(len(rows))
            tokens[each, at] = lowest
            keep = np.ones(tokens.shape, bool)
            keep[each, at + 1] = False
            tokens, ranks = (x[keep].reshape(len(rows), -1) for x in (tokens, ranks))
            ranks[:, -1] = NO_RANK
            for first in (at - 1, at):
                has = np.flatnonzero((first >= 0) & (first + 1 < tokens.shape[1]))
                place = first[has]
                right = tokens[has, place + 1]
                pair = self.of_pairs(tokens[has, place], np.maximum(right, 0))
                ranks[has, place] = np.where(right >= 0, pair, NO_RANK)
        return out

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same merges for one row, with the lowest rank of each block of pairs kept up to date."""
        count = len(piece)
        tokens = self.first[np.frombuffer(piece, np.uint8)]
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        ranks = np.full(-(-count // BLOCK) * BLOCK, NO_RANK, np.int32)
        ranks[: count - 1] = self.of_pairs(tokens[:-1], tokens[1:])
        table = ranks.reshape(-1, BLOCK)
        lows = table.min(axis=1)
        while True:
            block = int(lows.argmin())
            if lows[block] == NO_RANK:
                return tuple(tokens[tokens >= 0].tolist())
            at = block * BLOCK + int(table[block].argmin())
            gone = int(after[at])
            tokens[at], tokens[gone] = ranks[at], -1
            follower = after[at] = int(after[gone])
            if follower < count:
                before[follower] = at
            ranks[gone] = NO_RANK
            places = [(int(before[at]), at), (at, follower)]
            known = [(a, b) for a, b in places if a >= 0 and b < count]
            ranks[at] = NO_RANK
            if known:
                a, b = np.array(known).T
                ranks[a] = self.of_pairs(tokens[a], tokens[b])
            for touched in {at // BLOCK, gone // BLOCK, max(0, places[0][0]) // BLOCK}:
                lows[touched] = table[touched].min()


class KnownPieces:
    """Pieces encoded so far: a number for each, and the ids of all of them, one after the other."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def add(self, encoded: dict[bytes, tuple[int, ...]]) -> None:
        self.numbers.update(zip((piece.decode() for piece in encoded), range(len(self.numbers), len(self.numbers) + len(encoded))))
        lengths = np.fromiter(map(len, encoded.values()), np.int64, len(encoded))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded.values()), np.int32)])

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that were split into known pieces, one text after the other, and how many each has."""
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        starts = self.ends[numbers]
        lengths = self.ends[numbers + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum([0, *map(len, texts)])])


@functools.lru_cache(maxsize=2)
def _ranks(content: bytes) -> tuple[Ranks, KnownPieces]:
    return Ranks(content), KnownPieces()


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file (under 1 MB); by default the multilingual one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Token ids (array<int>) of a text, each match of PIECES encoded by itself; none for a null or empty text."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        own, known = _ranks(shared.value)
        split = regex.compile(PIECES).findall
        flat, lengths = [], []
        waiting, size = [], 0
        for i, text in enumerate(texts):
            waiting.append(split(text.as_py() or ""))
            size += len(text.as_py() or "")
            if size < TEXT_BYTES and i + 1 < len(texts):
                continue
            new = set(chain.from_iterable(waiting)).difference(known.numbers)
            if len(known.numbers) + len(new) > KNOWN_PIECES:
                known.clear()
                new = set(chain.from_iterable(waiting))
            known.add(own.encode_pieces(piece.encode() for piece in new))
            ids, counts = known.encode(waiting)
            flat.append(ids)
            lengths.append(counts)
            waiting, size = [], 0
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.empty(0, np.int64), *lengths]))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *flat]))

    return encode_texts(text)


def decode(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that an array of token ids stands for; empty for null. Null ids in an array stand for nothing."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode_ids(lists: pa.Array) -> pa.Array:
        # the tokens' bytes, one after the other, are cut where the lists end
        tokens = _ranks(shared.value)[0].tokens.take(lists.flatten())
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        _, places, data = tokens.buffers()
        offsets = np.frombuffer(places, np.int64)[ends] if len(tokens) else ends
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int32)), data or pa.py_buffer(b"")])

    return decode_ids(ids)
