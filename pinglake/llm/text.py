"""Word and shingle expressions shared by the text operators.

All of them work on whole texts and run inside the JVM. A null text has no
words.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, functions as F

#: Characters between words: ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Characters between alphanumeric words: every ASCII character that is
#: neither a digit nor a letter. Characters beyond ASCII belong to words.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Capital letters beyond ASCII, which lower() would change.
FOREIGN_CAPITALS = r"[\x{80}-\x{10FFFF}&&[\p{IsUppercase}\p{Lt}]]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body (or a lambda inside it) uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. lower() does the same, faster, unless
    the text holds other capital letters."""
    return (F.when(text.rlike(FOREIGN_CAPITALS), F.translate(text, ascii_uppercase, ascii_lowercase))
            .otherwise(F.lower(text)))


def split_words(text: Column, between: str = WHITE_SPACE) -> Column:
    """The text's words in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order; null if there
    are fewer words.

    Hashes of short runs are paired into hashes of runs twice as long, and the
    last pairing overlaps where ``size`` is no power of two.
    """
    def widen(hashes: Column, by: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, by + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    def all_windows(w: Column) -> Column:
        hashes, run = w, 1
        while run < size:
            by = min(run, size - run)
            hashes, run = widen(hashes, by), run + by
        return F.slice(hashes, 1, F.size(w) - (size - 1))

    return let(words, lambda w: F.when(F.size(w) >= size, all_windows(w)))


def shingle_set(words: Column, size: int) -> Column:
    """Distinct 64-bit hashes of every run of ``size`` words (two or more).
    Fewer words, but not none, are one shingle."""
    none = F.array().cast("array<bigint>")
    return let(words, lambda w: F.when(F.size(w) == 0, none).otherwise(
        F.coalesce(F.array_distinct(window_hashes(w, size)), F.array(F.xxhash64(w)))))
