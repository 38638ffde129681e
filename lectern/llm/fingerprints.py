"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once; the high bits choose one of 256 bins and each
bin keeps its smallest hash. An empty bin copies the first occupied bin in an order of its
own (optimal densification). The fingerprint stores the lowest four bits of every bin's
value, mixed with the bin's number, as one hexadecimal digit; the likeness of two fingerprints corrects for digits that agree by
chance.

Only DataFrame functions are used, and a document never leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
_BIN_SHIFT = 63 - 8  # hashes have 63 bits; the highest 8 are the bin
_EMPTY = 2**_BIN_SHIFT - 1
_QUICK_PROBES = 8
_SEPARATORS = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bin(value: Column) -> Column:
    return F.shiftright(value, _BIN_SHIFT).cast("int")


def _shingle_hashes(text: Column) -> Column:
    """Sorted hashes of all shingles; a text of fewer words is one shingle."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SEPARATORS)), r"[\x20\x09-\x0D]+")
    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE_WORDS)]), 1))
    return F.sort_array(_let(F.transform(words, lambda w: F.xxhash64(w)), shingles))


def _walks() -> tuple[Column, Column, Column]:
    """Per bin, the offset, step and inverse step of a walk that visits every bin once."""
    rng = np.random.default_rng(17)
    steps, offsets = rng.integers(0, BINS // 2, BINS) * 2 + 1, rng.integers(0, BINS, BINS)
    inverses = [pow(int(s), -1, BINS) for s in steps]
    return tuple(F.array(*[F.lit(int(v)) for v in values]) for values in (offsets, steps, inverses))


def _slots(smallest: Column) -> Column:
    """One value per bin, in order; null for an empty bin.

    Empty bins take part in the sort with the largest value of their range.
    """
    empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform(smallest, _bin))
    fillers = F.transform(empty, lambda i: F.shiftleft(i.cast("bigint"), _BIN_SHIFT).bitwiseOR(F.lit(_EMPTY)))
    return F.transform(F.sort_array(F.concat(smallest, fillers)),
                       lambda v: F.when(v.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, v))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: 256 hexadecimal digits.

    Equal texts have equal fingerprints, also when they differ only in white space or
    case. A null text has that of the empty text. Repeated shingles count once.
    """
    offsets, steps, inverses = _walks()

    def smallest_per_bin(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def digits(smallest: Column, slots: Column) -> Column:
        def value(own: Column, i: Column) -> Column:
            visit = lambda k: (F.get(offsets, i) + F.get(steps, i) * k).bitwiseAND(F.lit(BINS - 1))
            # The first occupied bin of the walk, found from the occupied bins themselves.
            place = lambda c: ((c - F.get(offsets, i)) * F.get(inverses, i)).bitwiseAND(F.lit(BINS - 1))
            first = F.array_min(F.transform(smallest, lambda v: place(_bin(v))))
            return F.coalesce(own, *[F.get(slots, visit(F.lit(k))) for k in range(_QUICK_PROBES)],
                              F.get(slots, visit(first)))
        return F.array_join(F.transform(slots, lambda own, i: F.hex(
            F.xxhash64(value(own, i), i).bitwiseAND(F.lit(15)))), "")

    return _let(_let(_shingle_hashes(text), smallest_per_bin),
                lambda smallest: _let(_slots(smallest), lambda slots: digits(smallest, slots)))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1."""
    same = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda e: e))
    chance = 1 / 16
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance)))
