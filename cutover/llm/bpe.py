"""Byte-level BPE: exact encoding and decoding of whole texts.

A text is cut into pre-tokens by the vocabulary's split pattern. Each distinct
pre-token of a stretch of texts is merged once: its parts and the ranks of its
adjacent pairs lie in contiguous arrays, the lowest rank is found by scanning,
the boundary it stands for is deleted and the two neighbouring ranks are looked
up anew. Many short words are scanned side by side as the rows of one matrix.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that byte-level BPE vocabularies of this family are built with.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text whose pre-tokens are held in memory together.
STRETCH = 4_000_000
#: Merged words that are remembered from stretch to stretch; beyond it, all are forgotten.
KEPT = 400_000
#: Texts that are decoded together.
DECODED = 500
#: Words longer than this are merged with a heap, as scanning them takes quadratic time.
SHORT = 64
NO_MERGE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: printable ones for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


#: The first character after the Latin blocks; texts without later ones are split by a faster pattern.
AFTER_LATIN = "\u0250"
_beyond_latin = re.compile(f"[{AFTER_LATIN}-\U0010ffff]").search


def _latin_split() -> re.Pattern:
    """The split pattern for Latin text, with its classes of letters, numbers and white space spelled out."""
    latin = [chr(code) for code in range(ord(AFTER_LATIN))]
    letters, numbers = ("".join(c for c in latin if unicodedata.category(c)[0] == kind) for kind in "LN")
    space = "\\t-\\r \x85\xa0"
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


class WordNumbers(dict):
    """Numbers words in the order they are first looked up; ``new`` lists those since it was last emptied."""

    def __init__(self, words: Iterable[str] = ()):
        super().__init__((word, k) for k, word in enumerate(words))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = k = len(self)
        self.new.append(word)
        return k

    def of(self, words: list[list[str]]) -> np.ndarray:
        """The numbers of all words, one after another."""
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))


class Vocabulary:
    """Merge and decoding tables of a byte-level BPE tokenizer definition (the text of its JSON file)."""

    def __init__(self, definition: str):
        self.definition = definition
        content = json.loads(definition)
        ids = content["model"]["vocab"]
        letters = _byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.bytes_of: list[bytes] = [b""] * self.size
        for token, i in ids.items():
            self.bytes_of[i] = bytes(map(byte_of.__getitem__, token))
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self._bytes = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self._byte_starts = np.cumsum([0, *map(len, self.bytes_of)])
        self.byte_ids = np.array([ids[letter] for letter in letters], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.byte_pair_ranks = self.ranks(self.byte_ids[:, None], self.byte_ids[None, :])
        self._split, self._split_latin = regex.compile(SPLIT).findall, _latin_split().findall
        self._specials = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})")
        self._own_splitter = None
        self._forget()

    def _forget(self) -> None:
        self._numbers = WordNumbers()
        self._ids, self._starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __reduce__(self):
        return Vocabulary, (self.definition,)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair of ids, NO_MERGE where there is none."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], NO_MERGE)

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text; special tokens' strings stay whole."""
        if self.special and any(s in text for s in self.special):
            parts = self._specials.split(text)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._split_plain(part))]
        return self._split_plain(text)

    def _split_plain(self, text: str) -> list[str]:
        if text.isascii() or not _beyond_latin(text):
            return self._split_latin(text)
        if all(unicodedata.category(letter) != "Cn" for letter in set(text)):
            return self._split(text)
        # Libraries of another Unicode version class characters without a meaning here otherwise.
        if self._own_splitter is None:
            from tokenizers import Tokenizer

            self._own_splitter = Tokenizer.from_str(self.definition).pre_tokenizer
        return [text[a:b] for a, b in self._spans(text)]

    def _spans(self, text: str) -> Iterator[tuple[int, int]]:
        start = 0
        for _, (a, b) in self._own_splitter.pre_tokenize_str(text):
            yield max(a, start), b
            start = b

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and where each word's begin (and the last one's end)."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        counts = np.zeros(len(raw), np.int64)
        pieces: list[tuple[np.ndarray, np.ndarray]] = []  # words' indexes and their rows of ids
        low = 0
        for high in (4, 8, 12, 16, 24, 32, SHORT):
            some = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(some):
                pieces += self._scan(some, b"".join(raw[k].ljust(high, b"\0") for k in some), lengths[some], high)
            low = high
        for k in np.flatnonzero(lengths > SHORT):
            pieces.append((np.array([k]), np.array([self._merge_long(raw[k])], np.int32)))
        for k, word in enumerate(words):
            if word in self.special:
                pieces = [(i[i != k], rows[i != k]) for i, rows in pieces]
                pieces.append((np.array([k]), np.array([[self.special[word]]], np.int32)))
        for at, rows in pieces:
            counts[at] = rows.shape[1]
        starts = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(starts[-1], np.int32)
        for at, rows in pieces:
            out[starts[at][:, None] + np.arange(rows.shape[1])] = rows
        return out, starts

    def _scan(self, at: np.ndarray, padded: bytes, lengths: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of at most ``width`` bytes together; yields those of equal token count, as they end."""
        letters = np.frombuffer(padded, np.uint8).reshape(-1, width)
        parts = self.byte_ids[letters]
        columns = np.arange(width)
        ranks = np.full(parts.shape, NO_MERGE, np.int32)
        ranks[:, :-1] = self.byte_pair_ranks[letters[:, :-1], letters[:, 1:]]
        ranks[columns >= lengths[:, None] - 1] = NO_MERGE
        lengths = lengths.copy()
        while len(at):
            low = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), low]
            ended = best == NO_MERGE
            if ended.any():
                for n in np.unique(lengths[ended]):
                    same = ended & (lengths == n)
                    yield at[same], parts[same, :n]
                going = ~ended
                at, parts, ranks, lengths, low, best = (x[going] for x in (at, parts, ranks, lengths, low, best))
            if not len(at):
                return
            row = np.arange(len(at))
            source = np.minimum(columns + (columns > low[:, None]), width - 1)
            parts = np.take_along_axis(parts, source, axis=1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            ranks[:, -1] = NO_MERGE
            parts[row, low] = self.merged[best]
            lengths -= 1
            right = low + 1 < lengths
            ranks[row, low] = NO_MERGE
            ranks[row[right], low[right]] = self.ranks(parts[row[right], low[right]], parts[row[right], low[right] + 1])
            left = low > 0
            ranks[row[left], low[left] - 1] = self.ranks(parts[row[left], low[left] - 1], parts[row[left], low[left]])

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, with the pairs' ranks in a heap."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        table = self._pairs()
        size = self.size
        heap = [(r, i) for i in range(len(parts) - 1) if (r := table.get(parts[i] * size + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or table.get(parts[i] * size + parts[j]) != rank:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (r := table.get(parts[i] * size + parts[k])) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := table.get(parts[h] * size + parts[i])) is not None:
                heapq.heappush(heap, (r, h))
        return [p for p in parts if p >= 0]

    def _pairs(self) -> dict[int, int]:
        if not hasattr(self, "_pair_table"):
            self._pair_table = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), strict=True))
        return self._pair_table

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin (and the last one's end)."""
        if len(self._numbers) > KEPT:
            self._forget()
        words = [self.split(text) for text in texts]
        at = self._numbers.of(words)
        ids, starts = self.merge(self._numbers.new)
        self._numbers.new = []
        self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, self._starts[-1] + starts[1:]])
        counts = np.diff(self._starts)[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        picked = np.arange(ends[-1]) + np.repeat(self._starts[at] - ends[:-1], counts)
        return self._ids[picked], ends[np.cumsum([0, *map(len, words)])]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts that ids stand for, given where each text's begin (and the last one's end).

        Bytes that are not valid UTF-8 become replacement characters.
        """
        sizes = np.diff(self._byte_starts)[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        raw = self._bytes[np.arange(ends[-1]) + np.repeat(self._byte_starts[ids] - ends[:-1], sizes)].tobytes()
        cuts = ends[starts].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in pairwise(cuts)]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer definition (JSON) from a path that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def stretches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts (NULL: empty) in lists of about STRETCH characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= STRETCH:
            yield held
            held, size = [], 0
    if held:
        yield held


def encoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A function from a text column to its token ids.

    NULL and empty texts give an empty array. Strings of special tokens inside a
    text are encoded as those tokens, nothing is added around it, and nothing is
    cut off or padded. The vocabulary travels to the executors once.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        lists = []
        for some in stretches(texts):
            ids, starts = shared.value.encode(some)
            lists.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids)))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A function from a column of token ids to the text they stand for; NULL gives an empty text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts: list[str] = []
        for low in range(0, len(ids), DECODED):
            some = ids.slice(low, DECODED)
            sizes = some.value_lengths().fill_null(0).to_numpy()
            texts += shared.value.decode(some.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
        return pa.array(texts, pa.string())

    return decode
