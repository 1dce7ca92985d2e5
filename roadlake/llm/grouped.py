"""Streaming through partitions: tables that never cut a group, and tasks that leave no memory behind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def tidy(function: Callable) -> Callable:
    """A ``mapInArrow`` function that gives spare memory back when its task ends, as the worker lives on for others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 200_000) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables of about ``rows`` rows that hold every key's rows together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if whole:
                yield table.slice(0, whole)
                held = table.slice(whole).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def first_rows(*keys: np.ndarray) -> np.ndarray:
    """Places where any of the sorted keys changes, the first row included."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    changed = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(np.concatenate([[True], changed]))


def places(first: np.ndarray, n: int) -> np.ndarray:
    """Each row's place within its group, from the groups' first rows."""
    return np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
