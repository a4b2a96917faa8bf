"""Order MinHash fingerprints: similar for texts at a small edit distance.

A text's words (long words in stretches of 12 characters) form overlapping k-mers. Repeated k-mers are
numbered by occurrence, so repetition counts. The hash range is cut into bins; in each bin the smallest
numbered k-mers are chosen, put back into text order and hashed together. Two texts agree in a bin if
the same k-mers stand there in the same order, which edits, moves and repeats all disturb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words per k-mer, bins per fingerprint (a power of two) and k-mers chosen per bin.
WORDS, BINS, CHOSEN = 3, 32, 2
#: Low bits of a packed number that hold a position; the rest is the hash.
POSITION_BITS = 26


def order_min_hash(text: Column) -> Column:
    """The bins of a text as an array of numbers; null marks a bin without k-mers, null text is empty."""
    place, bin_shift = (1 << POSITION_BITS) - 1, 63 - (BINS.bit_length() - 1)

    def packed(h: Column, position: Column) -> Column:
        """A non-negative number that sorts by hash, with the position in its low bits."""
        return (h.bitwiseAND(F.lit((1 << 63) - 1 - place))).bitwiseOR(position.cast("long"))

    def number(x: Column) -> Column:
        return F.shiftright(x, POSITION_BITS)

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit(place))

    def let(value: Column, body) -> Column:
        """``body`` of ``value``, which is computed once."""
        return F.element_at(F.transform(F.array(value), body), 1)

    def kmers(words: Column) -> Column:
        last = F.greatest(F.size(words) - WORDS, F.lit(0))
        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: packed(
            F.xxhash64(*[F.get(words, i + j) for j in range(WORDS)]), i))).otherwise(
                F.array().cast("array<long>"))

    def numbered(ordered: Column) -> Column:
        """Equal k-mers are neighbours: hash each with its place in their run."""
        starts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (
            number(F.get(ordered, i)) != number(F.get(ordered, i - 1))))
        return let(starts, lambda s: F.flatten(F.transform(s, lambda start, r: F.transform(
            F.sequence(F.lit(0), F.coalesce(F.get(s, r + 1), F.size(ordered)) - start - 1),
            lambda n: packed(F.xxhash64(number(F.get(ordered, start)), n), position(F.get(ordered, start + n)))))))

    def smallest(ordered: Column) -> Column:
        """The first CHOSEN of each bin."""
        return F.filter(ordered, lambda x, i: (i < CHOSEN) | (
            F.shiftright(F.get(ordered, i - CHOSEN), bin_shift) != F.shiftright(x, bin_shift)))

    def tuples(chosen: Column) -> Column:
        def one(b: Column) -> Column:
            own = F.filter(chosen, lambda x: F.shiftright(x, bin_shift) == b)
            in_text_order = F.array_sort(own, lambda x, y: (position(x) - position(y)).cast("int"))
            return F.when(F.size(own) > 0, F.xxhash64(F.transform(in_text_order, number)))
        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), one)

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\S{1,12})"), F.lit(1))
    return let(words, lambda w: let(F.sort_array(kmers(w)), lambda k: F.when(
        F.size(k) == 0, F.array_repeat(F.lit(None).cast("long"), BINS)).otherwise(
            let(F.sort_array(numbered(k)), lambda n: let(smallest(n), tuples)))))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1; 1 if both are empty.

    Bins agree only if all their k-mers do, so the similarity is the root of the share of agreeing bins.
    """
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(F.size(pairs) == 0, 1.0).otherwise(F.pow(same / F.size(pairs), F.lit(1 / CHOSEN)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hex digits, 16 per bin; an empty bin is 16 dots."""
    return F.array_join(F.transform(fingerprint, lambda x: F.when(x.isNull(), "." * 16).otherwise(
        F.lower(F.lpad(F.hex(x), 16, "0")))), "")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_chars`` and ``fingerprint`` (text, 16 digits per bin).

    Null counts as an empty text, whose bins are all empty; texts under three words have one k-mer.
    Equal texts have equal fingerprints. One scan, no shuffle.
    """
    return docs.select(id_col, F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"),
                       as_text(order_min_hash(F.col(text_col))).alias("fingerprint"))
