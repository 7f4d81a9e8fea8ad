"""Document fingerprints that stay comparable between very unequal documents.

A fingerprint keeps the hash of every five-word shingle that falls below a fixed share of the hash
range, so it grows with the document, and two fingerprints hold the same sample of what their
documents share.  Short documents would keep next to nothing that way: the ``LEAST`` smallest hashes
always stay.  Fingerprints merge like the sets they stand for, and tell how alike two documents are
or how much of one lies in the other.  Everything is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
SHARE = 8  # every SHARE-th hash is kept
LEAST = 64
TOP = 2 ** 63 - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """A hash, 0 to ``TOP``, of each run of ``words`` words, repeats included.

    Words are runs without ASCII white space in lower case.  A text with fewer words has them all as
    its one shingle; a NULL text or one without words has none.
    """
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D ]+"), lambda w: w != "")

    def run(w: Column, at: Column) -> Column:  # places beyond a short text are NULL and add nothing
        return F.shiftrightunsigned(F.xxhash64(*(F.get(w, at + place) for place in range(words))), 1)

    return _with(found, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))), lambda at: run(w, at))))


def _kept(hashes: Column, share: int, least: int) -> Column:
    below = F.array_distinct(F.filter(hashes, lambda h: h < TOP // share))
    return _with(below, lambda b: F.sort_array(F.when(F.size(b) >= least, b).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, least))))


def fingerprint(text: Column, words: int = WORDS, share: int = SHARE, least: int = LEAST) -> Column:
    """The text's fingerprint, ascending hashes as array<bigint>; equal texts have equal ones.  It is
    empty for a NULL text and for one without words."""
    return _with(shingle_hashes(text, words), lambda hashes: _kept(hashes, share, least))


def merged(a: Column, b: Column, share: int = SHARE, least: int = LEAST) -> Column:
    """The fingerprint of two documents' shingles together, from their fingerprints alone."""
    return _with(F.array_union(a, b), lambda hashes: _kept(hashes, share, least))


def _shared(a: Column, b: Column, share: int, least: int, use: Callable[..., Column]) -> Column:
    """``use(shared hashes, of a, of b)``, counted as far up as both fingerprints hold every hash."""
    def whole(s: Column) -> Column:
        return F.when(F.size(s) < least, TOP).otherwise(F.greatest(F.lit(TOP // share - 1), F.element_at(s, -1)))

    def counts(top: Column) -> Column:
        both = [F.filter(s, lambda h: h <= top) for s in (a, b)]
        return F.array(F.size(F.array_intersect(*both)), *(F.size(s) for s in both))

    return _with(_with(F.least(whole(a), whole(b)), counts), lambda n: use(n[0], n[1], n[2]))


def likeness(a: Column, b: Column, share: int = SHARE, least: int = LEAST) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the documents behind two fingerprints: exact where
    both have fewer than ``least`` shingles, and 1 for two documents without words."""
    return _shared(a, b, share, least, lambda common, of_a, of_b: F.when(
        of_a + of_b == 0, 1.0).otherwise(common / (of_a + of_b - common)))


def containment(a: Column, b: Column, share: int = SHARE, least: int = LEAST) -> Column:
    """Estimated share, 0 to 1, of the first document's shingles that the second holds too; NULL where
    the first is too short to tell."""
    return _shared(a, b, share, least, lambda common, of_a, of_b: F.when(of_a > 0, common / of_a))


def as_text(marks: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(marks, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
