"""Document fingerprints by I-Match over randomised lexicons.

The lexicon is the set of terms within a band of inverse document frequency:
neither so common that most texts have them nor so rare that they tell nothing.
Each of LEXICONS random orders nests ever smaller subsets of it, each half the
one before.  Of every order, a document uses the smallest subset that still holds
one of its terms; its distinct terms there, sorted and hashed, are one part of
its fingerprint.  Equal texts have equal fingerprints, and an edit changes only
the parts whose few terms it touches, so the share of equal parts tells how alike
two documents are.

Terms are known by a 20-bit hash.  The lexicon is then a bit map of 128 KB at any
size of the corpus, and documents are fingerprinted row by row, without a shuffle.
Rare terms that share a hash stay far below the band together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import let

LEXICONS = 16
#: Terms in a larger share of the documents are too common, those in a smaller share or in fewer documents too rare.
MAX_SHARE, MIN_SHARE, MIN_DOCS = 0.02, 0.0005, 2
#: Runs of letters and digits are terms, known by so many bits of their hash.
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"
TERM_BITS = 20


def distinct_terms(text: Column) -> Column:
    """Hashes of the text's distinct terms; an empty array for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_TERMS), "")
    return F.array_distinct(F.transform(words, lambda w: F.hash(w).bitwiseAND(F.lit((1 << TERM_BITS) - 1))))


def band_lexicon(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The terms within the band, counted over all documents, as a bit map in 64-bit words."""
    total = docs.count()
    counts = docs.select(F.explode(distinct_terms(F.col(text))).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(MIN_DOCS, MIN_SHARE * total), max(MIN_DOCS, MAX_SHARE * total)))
    word = F.shiftright("term", 6).alias("word")
    bit = F.expr("shiftleft(1L, term & 63)")
    found = band.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (TERM_BITS - 6), dtype=np.int64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"]
    return bits


def _part(terms: Column, lexicon: int) -> Column:
    """Hash of the terms in the smallest subset of one random order that holds any."""
    place = lambda t: F.xxhash64(t, F.lit(lexicon)).bitwiseAND(F.lit((1 << 40) - 1))
    # Subset j holds the places below 2 ** (40 - j): all up to the first place's highest bit.
    end = F.pow(F.lit(2.0), F.ceil(F.log2(F.array_min(F.transform(terms, place)) + 1)))
    return let(end, lambda end: F.hash(F.filter(terms, lambda t: place(t) < end)))


def with_fingerprint(docs: DataFrame, lexicon: np.ndarray, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a string of LEXICONS parts with 8 hex digits each.

    A text without a term in the lexicon uses all its terms; null, empty and
    termless texts share one fingerprint.  Other columns pass through, and an
    existing column named ``into`` is replaced.
    """
    literal = F.split(F.lit(",".join(map(str, lexicon.tolist()))), ",").cast("array<bigint>")  # folded into a constant
    inside = lambda bits, t: F.getbit(F.get(bits, F.shiftright(t, 6)), t.bitwiseAND(F.lit(63))) == 1
    banded = lambda terms: F.filter(terms, lambda t: inside(literal, t))
    chosen = let(distinct_terms(F.col(text)), lambda terms: let(banded(terms), lambda x: F.array_sort(F.when(F.size(x) > 0, x).otherwise(terms))))
    parts = let(chosen, lambda terms: F.concat(*(F.lpad(F.hex(_part(terms, i).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0") for i in range(LEXICONS))))
    return docs.withColumn(into, F.lower(parts))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts of two fingerprints, from 0 to 1."""
    same = (F.when(F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8), 1.0).otherwise(0.0) for i in range(LEXICONS))
    return sum(same, F.lit(0.0)) / LEXICONS
