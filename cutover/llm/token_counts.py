"""Token counts of texts without encoding most of their words.

Many pre-tokens are vocabulary entries. Which of these come out of the merges as
that one token is proved once, before any text is read: only they may be counted
as one on sight. Every other pre-token goes through the merges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cutover.llm.bpe import KEPT, Vocabulary, WordNumbers, stretches


def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """The pre-tokens that the vocabulary encodes as exactly one token."""
    texts = {raw.decode("utf-8", "ignore") for raw in vocabulary.bytes_of}
    words = [text for text in texts if text and vocabulary.split(text) == [text]]
    counts = np.diff(vocabulary.merge(words)[1])
    return frozenset(word for word, n in zip(words, counts.tolist(), strict=True) if n == 1)


class TokenCounter:
    """Counts tokens; knows the sizes of whole tokens from the start and remembers up to KEPT merged words."""

    def __init__(self, vocabulary: Vocabulary, whole: frozenset[str]):
        self.vocabulary, self.whole = vocabulary, whole
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.sizes = WordNumbers(self.whole), np.ones(len(self.whole), np.int64)

    def __reduce__(self):
        return TokenCounter, (self.vocabulary, self.whole)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.numbers) > KEPT:
            self._forget()
        words = [self.vocabulary.split(text) for text in texts]
        at = self.numbers.of(words)
        self.sizes = np.concatenate([self.sizes, np.diff(self.vocabulary.merge(self.numbers.new)[1])])
        self.numbers.new = []
        return np.diff(np.concatenate([[0], np.cumsum(self.sizes[at])])[np.cumsum([0, *map(len, words)])])


def token_counter(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A function from a text column to its token count; NULL and empty texts have 0."""
    shared = spark.sparkContext.broadcast(TokenCounter(vocabulary, whole_tokens(vocabulary)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [shared.value.count(some) for some in stretches(texts)]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return count
