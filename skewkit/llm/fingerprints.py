"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once. The hash's leading bits choose one of 256 bins, and
every bin keeps its smallest hash. An empty bin borrows from a full one: it looks through the
bins in a random order of its own, the same for all documents, until it meets a full one (optimal
densification, Shrivastava 2017), so that two documents agree in a borrowed bin as often as in
any other. Only the lowest four bits of each bin are kept, 128 bytes in all; since unequal values
agree in four bits once in 16 times, the estimated similarity is corrected for that (b-bit
MinHash, Li and Koenig 2010).

All steps are SQL expressions on one row: no shuffle, no Python.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
PER_LONG = 64 // KEPT_BITS
#: Bins an empty one tries before it ranks all full ones by a hash.
TRIES = 8
LAST_OF_EACH = 0x1111111111111111
WORD_ENDS = r"[^\p{L}\p{N}]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _probe_orders() -> list[Column]:
    """For each try, the bin that every bin looks at, as constant arrays."""
    rng = random.Random(1)
    return [F.lit([rng.randrange(BINS) for _ in range(BINS)]) for _ in range(TRIES)]


def _bin(h: Column) -> Column:
    """Bins ascend with the signed hash."""
    return F.shiftright(h, 64 - BIN_BITS).cast("int") + BINS // 2


def _kept(h: Column) -> Column:
    return h.bitwiseAND(F.lit(2**KEPT_BITS - 1))


def _densified(lowest: Column) -> Column:
    """Kept bits of all bins from the sorted smallest hashes of the full ones."""
    probes = _probe_orders()

    def gap(n: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("long"), n)

    def spread(hashes: Column) -> Column:
        """Kept bits by bin, null for empty bins."""
        def with_gap(h: Column, i: Column) -> Column:
            following = F.coalesce(_bin(F.get(hashes, i + 1)), F.lit(BINS))
            return F.concat(F.array(_kept(h)), gap(following - _bin(h) - 1))

        return F.concat(gap(_bin(hashes[0])), F.flatten(F.transform(hashes, with_gap)))

    def borrow(b: Column, values: Column, hashes: Column) -> Column:
        ranked = F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("r"), h.alias("h"))))
        return F.coalesce(*[values[p[b]] for p in probes], _kept(ranked["h"]))

    def fill(hashes: Column) -> Column:
        return _let(spread(hashes), lambda values: F.transform(values, lambda v, b: F.coalesce(v, borrow(b, values, hashes))))

    return _let(lowest, fill)


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The packed fingerprint, ``array<bigint>`` of 16 longs.

    Words are runs of letters and digits in lower case. A text of fewer words than a shingle has
    one shingle of all of them; null, empty and wordless texts share one fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_ENDS), lambda w: w != "")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle - 1), F.lit(1)))
        return F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, shingle))))

    def first_of_bins(s: Column) -> Column:
        return F.filter(s, lambda h, i: (i == 0) | (_bin(h) != _bin(s[F.greatest(i - 1, F.lit(0))])))

    def packed(values: Column) -> Column:
        def together(group: Column) -> Column:
            part = F.slice(values, group * PER_LONG + 1, PER_LONG)
            return F.aggregate(part, F.lit(0).cast("long"), lambda acc, v: F.shiftleft(acc, KEPT_BITS).bitwiseOR(v))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), together)

    lowest = _let(_let(words, hashes), first_of_bins)
    return _let(_densified(lowest), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two packed fingerprints, 0 to 1."""
    def unequal(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        any_bit = d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseOR(F.shiftrightunsigned(d, 3))
        return F.bit_count(any_bit.bitwiseAND(F.lit(LAST_OF_EACH)))

    agree = 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda s, n: s + n) / BINS
    by_chance = 2.0**-KEPT_BITS
    return F.greatest(F.lit(0.0), (agree - by_chance) / (1 - by_chance))


def as_text(packed: Column) -> Column:
    """A packed fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
