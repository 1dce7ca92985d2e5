"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
SPACES = b"\x20\t\n\x0b\x0c\r"
WORDS = 5
CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_LETTERS = mix(np.arange(1, 257, dtype=U))
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
_PLACES = mix(np.arange(1001, 1001 + WORDS, dtype=U)) | U(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U)
    steps[0] = 1
    return np.cumprod(steps)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the joined texts, ASCII letters in lower case, and the text that holds it.

    ``offsets`` has each text's first byte and the end. A word's hash is a
    polynomial of its bytes, taken as a difference of running sums.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    sums = np.concatenate([np.zeros(1, U), np.cumsum(_LETTERS[data] * _powers(_BASE, max(1, len(data)))[: len(data)])])
    back = _powers(pow(_BASE, -1, 1 << 64), max(1, len(data)))
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``WORDS`` words, as ascending hashes.

    A text with fewer words is one shingle; one without words, or null, has none.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    part = np.cumsum(sizes) // CHUNK_BYTES
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(texts)]])
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if first == last:
            continue
        joined = "".join(pc.fill_null(texts.slice(first, last - first), "").to_pylist()).encode()
        offsets = np.concatenate([[0], np.cumsum(sizes[first:last])])
        words, owner = word_hashes(np.frombuffer(joined, np.uint8), offsets)
        ends = np.searchsorted(owner, np.arange(last - first + 1))
        whole = max(0, len(words) - WORDS + 1)
        runs = mix(sum((words[i : i + whole] * _PLACES[i] for i in range(WORDS)), np.zeros(whole, U)))
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            else:
                yield mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True, dtype=U) + U(b - a)) if b > a else words[:0]
