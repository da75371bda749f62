"""One-permutation MinHash fingerprints of texts, and the likeness of two of them.

Every run of five words is hashed once. The hash's top bits choose a bin and each bin
keeps its smallest hash. An empty bin copies a full one, which it finds by a pseudo-random
walk of its own over all bins (optimal densification). Only the low bits of each bin are
stored; likeness counts equal bins and takes off the share that agrees by chance.

All of it is plain column expressions. Defined results: a null text counts as empty; texts
of fewer than five words have one run, all their words; two texts without words are alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 128
BIN_BITS = 7
#: Bits stored for each bin; sixteen bins fill one 64-bit integer.
KEPT_BITS = 4
BINS_PER_LONG = 64 // KEPT_BITS
RUN = 5


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _run_hashes(text: Column) -> Column:
    """Sorted non-negative hashes of all runs of five words."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r\f\x0b")), r"\s+")

    def runs(hashed: Column) -> Column:
        starts = F.slice(hashed, 1, F.greatest(F.size(hashed) - (RUN - 1), F.lit(1)))
        return F.transform(starts, lambda h, i: F.shiftrightunsigned(F.xxhash64(h, *[F.get(hashed, i + n) for n in range(1, RUN)]), 1))

    return F.sort_array(bound(F.transform(words, lambda w: F.xxhash64(w)), runs))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 63 - BIN_BITS).cast("int")


def _filled(smallest: Column) -> Column:
    """All bins from the smallest hash of each full bin, in order of bins."""

    def bins(pair: Column) -> Column:
        at = lambda n: F.get(pair["least"], F.array_position(pair["bins"], n).cast("int") - 1)

        def fill(n: Column) -> Column:
            # An odd step visits every bin once, so the walk ends at a full one.
            walk = F.struct(n.alias("n"), F.xxhash64(n).alias("h"))
            place = lambda w, k: F.pmod(F.shiftrightunsigned(w["h"], 32) + k * (F.pmod(w["h"], F.lit(2**20)) * 2 + 1), F.lit(BINS)).cast("int")
            return F.coalesce(at(n), bound(walk, lambda w: F.coalesce(*[at(place(w, k)) for k in range(BINS)])))

        # Hashed once more with the bin's number, so that copies of one hash have low bits of their own.
        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda n: F.xxhash64(fill(n), n))

    return bound(F.struct(smallest.alias("least"), F.transform(smallest, _bin).alias("bins")), bins)


def fingerprint(text: Column) -> Column:
    """The packed fingerprint, an array of 64-bit integers."""
    first_of_bin = lambda all_: F.filter(all_, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(all_, i - 1))))

    def pack(bins: Column) -> Column:
        low = lambda h: h.bitwiseAND(F.lit(2**KEPT_BITS - 1))
        part = lambda n: F.slice(bins, F.lit(n * BINS_PER_LONG + 1), F.lit(BINS_PER_LONG))
        joined = lambda n: F.aggregate(part(n), F.lit(0).cast("long"), lambda a, h: F.shiftleft(a, KEPT_BITS).bitwiseOR(low(h)))
        return F.array(*[joined(n) for n in range(BINS // BINS_PER_LONG)])

    return bound(_filled(bound(_run_hashes(text), first_of_bin)), pack)


def as_text(packed: Column) -> Column:
    return F.concat_ws("", F.transform(packed, lambda part: F.lpad(F.hex(part), 16, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' runs, from 0 to 1."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        folded = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2))
        return F.bit_count(folded.bitwiseAND(F.lit(0x1111111111111111)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda s, n: s + n)
    equal, chance = 1 - unequal / F.lit(BINS), 2.0**-KEPT_BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
