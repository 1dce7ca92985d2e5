"""Cutting texts into units that a tokenizer treats independently, and remembering their tokens."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = "\x00"
OTHER_SPACES = [c for c in map(chr, range(0x110000)) if c.isspace() and c not in " \n"]

# Texts that cannot be cut at every space and newline: empty ones, other white space, runs of it, or some at an end.
UNCERTAIN = rf"\A\z|[\x00{''.join(OTHER_SPACES)}]|[ \n][ \n]|\A[ \n]|[ \n]\z"


class Memo(dict):
    """Remembers ``make(unit)``; forgets everything when it holds ``limit`` entries."""

    def __init__(self, make: Callable, limit: int = 1_000_000) -> None:
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, unit):
        if len(self) >= self.limit:
            self.clear()
        value = self[unit] = self.make(unit)
        return value


def single_spaced(text: str) -> list[str] | None:
    """The text cut before each space and around each newline; None unless these stand alone and no other white space does.

    A lone space or newline between other characters is a boundary for sure,
    whatever the tokenizer makes of tabs and of runs of white space.
    """
    if CUT in text or any(map(text.__contains__, OTHER_SPACES)):
        return None
    if text.count(" ") + text.count("\n") != len(text.split()) - 1:
        return None
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split(CUT)


def without_marks(unit: str) -> tuple[str, str]:
    """A unit as what stands before its closing punctuation marks, and these marks."""
    core = unit.rstrip(string.punctuation)
    return core, unit[len(core) :]


def encode_texts(
    texts: pa.Array, unit_ids: Callable[[list[str]], list[bytes]], whole_ids: Callable[[str], bytes], lead: str = ""
) -> list[bytes]:
    """Ids (little-endian 32-bit) of each text, joined from those of its units.

    ``unit_ids`` gets the distinct units of all texts at once. Texts in which not
    every space and newline is a boundary for sure go to ``whole_ids``; nulls
    count as empty. ``lead`` is put before each text that is cut.
    """
    texts = pc.fill_null(texts, "")
    uncertain = pc.match_substring_regex(texts, UNCERTAIN)
    found = [whole_ids(text.as_py()) if odd.as_py() else b"" for text, odd in zip(texts, uncertain, strict=True)]
    certain = texts.filter(pc.invert(uncertain))
    if not len(certain):
        return found
    marked = pc.replace_substring(pc.replace_substring(certain, " ", CUT + " "), "\n", f"{CUT}\n{CUT}")
    units = pc.split_pattern(pc.binary_join_element_wise(lead, marked, ""), CUT)
    coded = units.flatten().dictionary_encode()
    own = unit_ids(coded.dictionary.to_pylist())
    lengths = np.array([len(x) // 4 for x in own])
    at = coded.indices.to_numpy()
    counts = lengths[at]
    ends = np.cumsum(counts)
    # Each unit's ids lie in one row after the other; every occurrence copies its stretch of them.
    stretch = np.repeat((np.cumsum(lengths) - lengths)[at] - (ends - counts), counts)
    ids = np.frombuffer(b"".join(own), "<u4")[np.arange(len(stretch)) + stretch]
    offsets = units.offsets.to_numpy()
    bounds = np.append(0, ends)[offsets - offsets[0]]
    for row, start, end in zip(np.flatnonzero(~uncertain.to_numpy(zero_copy_only=False)), bounds, bounds[1:], strict=False):
        found[row] = ids[start:end].tobytes()
    return found
