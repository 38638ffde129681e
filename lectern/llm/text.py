"""Vectorised text helpers shared by the operators that run NumPy inside Spark tasks.

Texts are handled in blocks of bounded size, so memory does not depend on the
length of a single text or on the number of texts in an Arrow batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_CHARS = 400_000
SEPARATOR = re.compile(r"[\x20\x09-\x0D]")

_WORD_BASE = 0x9E3779B97F4A7C15
_WORD_BASE_INVERSE = pow(_WORD_BASE, -1, 2**64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def blocks(texts: Sequence[str | None], overlap: int = 0, at_words: bool = False,
           size: int = BLOCK_CHARS) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Group texts into blocks of about ``size`` characters: (text positions, pieces).

    A longer text is cut into several pieces. Consecutive pieces share
    ``overlap`` characters; with ``at_words`` they are cut at white space instead.
    """
    owners, pieces, held = [], [], 0
    for i, text in enumerate(texts):
        text, start = text or "", 0
        while True:
            end = start + size
            if at_words and end < len(text):
                gap = SEPARATOR.search(text, end)
                end = gap.start() if gap else len(text)
            piece = text if start == 0 and end >= len(text) else text[start:end + overlap]
            owners.append(i)
            pieces.append(piece)
            held += len(piece)
            if held >= size:
                yield np.array(owners), pieces
                owners, pieces, held = [], [], 0
            if end + overlap >= len(text):
                break
            start = end
    if pieces:
        yield np.array(owners), pieces


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _byte_table() -> np.ndarray:
    """A random odd number per byte; A-Z share those of a-z."""
    table = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    table[65:91] = table[97:123]
    return table


_BYTES = _byte_table()
_IS_SEPARATOR = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, at least ``n`` of them."""
    if base not in _power_tables or len(_power_tables[base]) < n:
        table = np.full(n + n // 4, base, np.uint64)
        table[0] = 1
        _power_tables[base] = np.multiply.accumulate(table)
    return _power_tables[base]


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of every text, and the first word of each text.

    A word is a run of characters other than space, tab and line breaks; A-Z
    count as a-z. The words of text ``i`` are ``hashes[first[i]:first[i + 1]]``.
    """
    found, counts = [], np.zeros(len(texts) + 1, np.int64)
    for owners, pieces in blocks(texts, at_words=True):
        encoded = [p.encode("utf-8", "surrogatepass") for p in pieces]
        data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
        gap = _IS_SEPARATOR[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        # A polynomial in the bytes of each word, for all words at once: a difference of
        # one running sum, divided by the power at which the word starts.
        running = np.cumsum(_BYTES[data] * _powers(_WORD_BASE, len(data))[:len(data)])
        hashes = running[ends - 1] - running[starts - 1]
        hashes *= _powers(_WORD_BASE_INVERSE, len(data))[starts]
        found.append(mix(hashes + (ends - starts).astype(np.uint64)))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        piece = np.searchsorted(np.cumsum(lengths) + 1, starts, side="right")
        np.add.at(counts, owners + 1, np.bincount(piece, minlength=len(pieces)))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), np.cumsum(counts)
