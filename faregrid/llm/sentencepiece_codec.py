"""SentencePiece encoding and decoding of whole tables, for byte-pair models.

The distinct words of a batch are laid end to end and indexed by a suffix array.  A binary search
for every piece of the vocabulary gives all places where it occurs, the edges of a lattice over the
text.  The edges are sorted by where they end and relaxed in that order: the last piece of a prefix
is the one edge that byte-pair merging would leave standing next to the piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from faregrid.llm.batches import ROWS, cuts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
KNOWN_WORDS = 300_000
INDEX_CHARACTERS = 1 << 17
PAIR_SLOTS = 1 << 22
NEVER = np.iinfo("int64").max


def _suffix_order(codes: np.ndarray, size: int, length: int) -> np.ndarray:
    """The first ``size`` suffixes of ``codes`` in the order of their first ``length`` codes or more.

    Prefix doubling: the ranks by four codes give those by eight, and so on.
    """
    padded = np.append(codes, np.zeros(4, codes.dtype)).astype("uint64")
    keys = np.zeros(len(codes), "uint64")
    for at in range(4):
        keys = keys << np.uint64(16) | padded[at:at + len(codes)]
    known = 4
    while True:
        order = np.argsort(keys)
        if known >= length:
            return order[order < size]
        ordered = keys[order]
        ranks = np.zeros(len(codes) + known, "uint64")  # what lies behind the end comes first
        ranks[order] = 1 + np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        keys = ranks[:-known] << np.uint64(32) | ranks[known:]
        known *= 2


class PieceDecoder:
    """Turns token ids of the model in ``path`` back into texts."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.spelt = [bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.replace(SPACE, " ").encode()
                      for i, text in enumerate(texts)]
        self.dummy = model.encode("a", out_type=str)[0].startswith(SPACE)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelt.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1 if self.dummy else 0:]


class PieceEncoder:
    """Encodes texts with the model in ``path``; gives the ids that merging gives."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                                or model.is_unused(i))]
        if any(SPACE in self.texts[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that span several words are not supported")
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.dummy = model.encode("a", out_type=str)[0].startswith(SPACE)
        self.ids = {self.texts[i]: i for i in plain}
        self.longest = max(map(len, self.ids))
        # Merges of a higher score come first; single characters are there from the start.
        self.rank = np.full(size, -1, "int64")
        merged = [i for i in plain if len(self.texts[i]) > 1]
        for rank, i in enumerate(sorted(merged, key=lambda i: -model.get_score(i))):
            self.rank[i] = rank
        splits = [(self.ids[a] * size + self.ids[b], self.rank[i]) for i in merged
                  for at in range(1, len(self.texts[i]))
                  if (a := self.texts[i][:at]) in self.ids and (b := self.texts[i][at:]) in self.ids]
        self.pairs, self.pair_ranks = np.array(sorted(splits), "int64").T
        self.may_merge = np.zeros(PAIR_SLOTS, bool)
        self.may_merge[self._slot(self.pairs)] = True
        self.left, self.right, self.whole = np.arange(size), np.arange(size), np.zeros(size, bool)
        for i in plain:
            self.whole[i] = self._derive(i)
        letters = sorted({c for i in plain for c in self.texts[i]})
        self.codes = {c: bytes([1 + n // 254, 1 + n % 254]) for n, c in enumerate(letters)}
        self.table = np.full(0x110000, 0xFEFE, ">u2")
        self.table[list(map(ord, letters))] = [int.from_bytes(self.codes[c]) for c in letters]
        width = 2 * self.longest
        usable = sorted(np.flatnonzero(self.whole), key=lambda i: self._code(self.texts[i]))
        self.usable = np.array(usable)
        keys = [self._code(self.texts[i]) for i in usable]
        self.low = np.array(keys, f"S{width}")
        self.high = np.array([key.ljust(width, b"\xff") for key in keys], f"S{width}")
        self.lengths = np.array([len(text) for text in self.texts])
        self.known: dict[str, bytes] = {}

    def _code(self, text: str) -> bytes:
        return b"".join(self.codes.get(c, b"\xfe\xfe") for c in text)

    def _derive(self, piece: int) -> bool:
        """Merges the piece's own characters; notes its last merge and whether it comes out whole."""
        parts = [self.ids.get(c, -1) for c in self.texts[piece]]
        while len(parts) > 1:
            joined = [self.ids.get(self.texts[a] + self.texts[b], -1) if min(a, b) >= 0 else -1
                      for a, b in zip(parts, parts[1:])]
            ranks = [self.rank[i] if i >= 0 else NEVER for i in joined]
            at = int(np.argmin(ranks))
            if joined[at] < 0:
                return False
            if len(parts) == 2:
                self.left[piece], self.right[piece] = parts
            parts[at:at + 2] = [joined[at]]
        return parts == [piece]

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B1 >> 20) & (PAIR_SLOTS - 1)

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.texts) + b
        ranks = np.full(len(keys), NEVER)
        some = np.flatnonzero(self.may_merge[self._slot(keys)])  # most pairs never merge
        keys = keys[some]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        ranks[some] = np.where(self.pairs[at] == keys, self.pair_ranks[at], NEVER)
        return ranks

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours as it is: their merges are undone, latest
        first, and at no time may the pieces at the border have had an earlier merge."""
        apart = self._merge_rank(a, b) == NEVER
        open_ = np.flatnonzero(apart)
        x, y = a[open_], b[open_]
        while len(open_):
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_x = rank_x > rank_y
            limit = np.maximum(rank_x, rank_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            cross = self._merge_rank(x, y)
            # Of equal merges the left one comes first.
            wrong = (limit >= 0) & np.where(undo_x, cross < limit, cross <= limit)
            apart[open_[wrong]] = False
            more = (limit >= 0) & ~wrong
            open_, x, y = open_[more], x[more], y[more]
        return apart

    def _learn(self, words: list[str]) -> None:
        lengths = np.array([len(word) for word in words])
        starts = np.cumsum(lengths + 1) - lengths - 1
        size = int(starts[-1] + lengths[-1])
        text = "\0".join(words) + "\0" * (self.longest + 1)
        codes = self.table[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        codes[starts + lengths] = 0  # between words
        codes[size:] = 0
        pairs = codes.view("u1").reshape(-1, 2)
        windows = np.lib.stride_tricks.sliding_window_view(pairs, self.longest, axis=0)[:size]
        suffixes = windows.transpose(0, 2, 1).reshape(size, -1).view(f"S{2 * self.longest}").ravel()
        order = _suffix_order(codes, size, self.longest)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, "right")
        counts = high - low
        piece = np.repeat(self.usable, counts)
        start = order[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        word_at = np.repeat(np.arange(len(words)), lengths + 1)
        # A character outside the vocabulary is an edge of its own, spelt in bytes later.
        odd = np.flatnonzero((pairs[:size] == 254).all(1))
        piece = np.concatenate([piece, np.full(len(odd), -1)])
        start = np.concatenate([start, odd])
        end = start + np.where(piece < 0, 1, self.lengths[piece])
        level = end - starts[word_at[start]]
        level = level.astype(np.min_scalar_type(int(lengths.max())))  # small numbers sort faster
        by_end = np.argsort(level, kind="stable")
        piece, start, end = piece[by_end], start[by_end], end[by_end]
        cuts = np.searchsorted(level[by_end], np.arange(1, lengths.max() + 2))
        last, back = np.full(size + 1, -2), np.zeros(size + 1, "int64")
        first = np.zeros(size + 1, bool)
        first[starts] = True
        for a, b in zip(cuts, cuts[1:]):
            p, s, e = piece[a:b], start[a:b], end[a:b]
            before = last[s]
            good = first[s] | (before == -1) | ((p == -1) & (before != -2))
            check = np.flatnonzero(~good & (before >= 0))
            good[check] = self._stay_apart(before[check], p[check])
            last[e[good]], back[e[good]] = p[good], s[good]
        # From the end of every word back to its start, all words at once.
        at, found = starts + lengths, []
        while len(at):
            found.append(np.stack([at, last[at]]))
            at = back[at]
            at = at[~first[at]]
        ends, pieces = np.concatenate(found, axis=1)
        order = np.argsort(ends)
        ends, pieces = ends[order], pieces[order]
        cuts = np.searchsorted(ends, np.append(starts, size + 1), "right")
        data = pieces.astype("<i4").tobytes()
        for word, a, b in zip(words, (4 * cuts[:-1]).tolist(), (4 * cuts[1:]).tolist()):
            self.known[word] = data[a:b]
        for i in np.unique(word_at[ends[pieces == -1] - 1]).tolist():
            self.known[words[i]] = self._spell(words[i], starts[i], ends[cuts[i]:cuts[i + 1]],
                                               pieces[cuts[i]:cuts[i + 1]])

    def _spell(self, word: str, start: int, ends: np.ndarray, pieces: np.ndarray) -> bytes:
        """The ids of a word with characters outside the vocabulary, which are spelt in bytes."""
        ids = []
        for end, piece in zip(ends.tolist(), pieces.tolist()):
            odd = word[end - 1 - start].encode("utf-8", "replace") if piece == -1 else b""
            ids += [self.bytes.get(value, self.unknown) for value in odd] or [piece]
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [WORDS.findall(((SPACE if self.dummy else "") + text if text else "").replace(" ", SPACE))
                 for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        some, size = [], 0
        for word in set().union(*split).difference(self.known):
            some.append(word)
            size += len(word)
            if size > INDEX_CHARACTERS:
                self._learn(some)
                some, size = [], 0
        if some:
            self._learn(some)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]


@cache
def encoder(path: str) -> PieceEncoder:
    """The process's one encoder for the model, which remembers words between batches."""
    return PieceEncoder(path)


@cache
def decoder(path: str) -> PieceDecoder:
    """The process's one decoder for the model."""
    return PieceDecoder(path)


def encode(text: Column, model: str) -> Column:
    """The token ids of each whole text as ``array<int>``.  NULL and empty texts have none.
    ``model`` is the path of a model file that all executors can read."""
    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for run in cuts(batch):  # given back piece by piece, so that a worker never holds a batch's ids
                found = encoder(model).encode(batch.slice(*run).fill_null("").to_pylist())
                offsets = np.cumsum([0] + [len(x) for x in found]).astype("int32")
                yield pa.ListArray.from_arrays(offsets, np.concatenate(found))

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text that the token ids stand for; NULL for NULL."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, offsets = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            valid = batch.is_valid().to_pylist()
            for at in range(0, len(batch), ROWS):
                yield pa.array([decoder(model).decode(values[a:b]) if known else None for a, b, known in zip(
                    offsets[at:at + ROWS], offsets[at + 1:], valid[at:at + ROWS])], pa.string())

    return text(ids)
