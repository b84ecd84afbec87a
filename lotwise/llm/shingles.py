"""Distinct word shingles of whole texts, as 64-bit hashes, computed in bulk.

Words are the runs of bytes between ASCII white space (space, tab to
carriage return); ``A``-``Z`` count as lower case and every other byte as
itself, so UTF-8 text needs no decoding.  All words of a block of texts are
hashed together with prefix sums of a polynomial hash, then combined into
shingles; only the removal of repeats runs text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Texts are hashed in blocks of about this many bytes, which stay in the CPU's cache."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, factor: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2**64, kept between calls up to a few blocks."""
    table = _powers[which]
    if len(table) < n:
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps)
        if n <= 8 * BLOCK_BYTES:
            _powers[which] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (with the total last)."""
    n = len(data)
    inside = ~_SPACE[data]
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < n]] = False  # a word never runs on from the text before
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:] & before[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _power("up", _BASE, n), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, n)[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, bounds)


def word_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: their bytes, where each text begins in them, word hashes, and each text's first word."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        block, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        words, firsts = _word_hashes(block, bounds) if len(block) else (np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
        yield block, bounds, words, firsts
        first = last


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words gives its whole word sequence as one shingle; a
    null, empty or blank text gives none.
    """
    for _, _, words, firsts in word_blocks(texts):
        yield from _block_sets(words, firsts, width)


def _block_sets(words: np.ndarray, firsts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    n = max(0, len(words) - width + 1)
    rolled = words[:n].copy()
    for k in range(1, width):
        rolled = rolled * _BASE + words[k : k + n]
    rolled = mix(rolled)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= width:
            s = np.sort(rolled[a : b - width + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * _BASE + words[k])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
