"""Winnowing fingerprints of texts, and how alike two of them are.

Every run of GRAM adjacent words is hashed; of each window of WINDOW adjacent
hashes the smallest is kept, the rightmost one of equals, with its position. Two
texts that share any ``GRAM + WINDOW - 1`` adjacent words share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Powers of two: grams and windows are put together from ever wider halves.
GRAM = 4
WINDOW = 4
#: Scripts that put no spaces between words: each letter counts as a word.
_UNSPACED = "[" + "".join(rf"\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")) + "]"
#: So does each letter with at least so many others on both sides before the next space, as in long unspaced strings.
LONG = 15
#: Where words end. Only the letters around a place decide, so an edit changes no words further off.
_ENDS = rf" |(?<=[^ ])(?={_UNSPACED})|(?<={_UNSPACED})(?=[^ ])|(?<=[^ ]{{{LONG}}})(?=[^ ]{{{LONG}}})"
#: Hashes are compared by as many bits as leave a long room for a position.
_LAST = 2**32 - 1


def _with_later(values: str, apart: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with the one so far to its right, or with NULL past the end."""
    return F.zip_with(values, F.slice(values, F.lit(1 + apart), F.size(values)), combine)


def with_fingerprint(rows: DataFrame, text: str, to: str) -> DataFrame:
    """Add the fingerprint of a text column as an array of (hash, position) structs.

    Positions count words from 0. A text of fewer than ``GRAM + WINDOW - 1`` words
    has one entry, and an empty or NULL text none. Equal texts have equal
    fingerprints. ``to`` names the new column; no other column is touched.
    """
    work = f"{to}__work"
    content = F.coalesce(text, F.lit(""))
    words = rows.withColumn(work, F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(content, _ENDS)))
    hashed = words.withColumn(work, F.transform(work, lambda word: F.xxhash64(word)))
    width = 1
    while width < GRAM:
        hashed = hashed.withColumn(work, _with_later(work, width, lambda a, b: F.xxhash64(a, b)))
        width *= 2
    # The hash comes first and the position last, counted downwards: the minimum is the rightmost of equals.
    packed = hashed.withColumn(
        work,
        F.transform(
            F.slice(work, 1, F.greatest(F.size(work) - (GRAM - 1), F.lit(1))),
            lambda gram, at: F.shiftleft(F.shiftrightunsigned(gram, 33), 32) + (F.lit(_LAST) - at),
        ),
    )
    lowest = packed
    width = 1
    while width < WINDOW:
        lowest = lowest.withColumn(work, _with_later(work, width, lambda a, b: F.least(a, b)))
        width *= 2
    kept = F.array_distinct(F.slice(work, 1, F.greatest(F.size(work) - (WINDOW - 1), F.lit(1))))
    entry = lambda low: F.struct(
        F.shiftright(low, 32).alias("hash"), (F.lit(_LAST) - low.bitwiseAND(F.lit(_LAST))).cast("int").alias("position")
    )
    return lowest.withColumn(to, F.transform(kept, entry)).drop(work)


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints as a part of all their hashes; 1 if both are empty."""
    ours, theirs = F.array_distinct(one["hash"]), F.array_distinct(other["hash"])
    union = F.size(F.array_union(ours, theirs))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(ours, theirs)) / union)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as ``hash@position`` pairs in hexadecimal, separated by spaces."""
    return F.array_join(
        F.transform(fingerprint, lambda x: F.concat(F.lower(F.hex(x["hash"])), F.lit("@"), F.lower(F.hex(x["position"])))), " "
    )
