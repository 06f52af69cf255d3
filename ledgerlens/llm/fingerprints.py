"""Bottom-k fingerprints of texts: the k smallest hashes of a text's word shingles, as Spark SQL expressions.

A fingerprint is a uniform sample of the shingles. Fingerprints of parts merge into that of the whole, and two of them
estimate how much their texts resemble or contain each other and how many distinct shingles a text has. Fingerprints
with fewer than k hashes hold all shingles, and their estimates are exact. All functions take and return columns; null
texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 64
_WORDS = r"[\p{L}\p{N}]+"


def text_words(text: Column) -> Column:
    """The words of a text in order: runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORDS), F.lit(0))


def shingle_hashes(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of n words, repeats included; a shorter text with words has one, of all its words."""

    def hashed(words: Column) -> Column:
        firsts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))
        return F.transform(firsts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, n))))

    # Going through a list of one binds the words to a name, so they are worked out once and not for every shingle.
    return F.get(F.transform(F.array(text_words(text)), hashed), F.lit(0))


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """The smallest distinct shingle hashes in ascending order, at most ``size``; none for a text without words."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts taken together (but for shingles across the seam)."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared part of all shingles of two texts, 0 to 1; 1 for two texts without words."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``size``, else from how closely the hashes lie."""
    # Hashes spread evenly over 2**64 values from -2**63 on.
    part = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / part)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated part of the first text's shingles that the second one has, 0 to 1; 1 if the first has none."""
    like, ours, theirs = resemblance(a, b, size), distinct_shingles(a, size), distinct_shingles(b, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), like * (ours + theirs) / (1 + like) / ours))


def fingerprint_text(a: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
