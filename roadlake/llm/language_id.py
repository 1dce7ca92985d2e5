"""Language identification of whole texts, with spans for texts that mix languages.

Every word is scored for every language by its letter n-grams. The word's
script first narrows the languages to those whose training text uses it. A
Viterbi pass over the words, which pays a penalty for each change of language,
then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.grouped import tidy
from roadlake.llm.shingles import U, mix

UNKNOWN = "und"
SLOTS = 1 << 17
ORDERS = (2, 3, 4)
TRAINING_PER_LANGUAGE = 5_000
SWITCH_PENALTY = 25.0
CHUNK_LETTERS = 1 << 20
# First code points of blocks that tell scripts apart; a script reaches to the next start.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0700: "syriac", 0x0750: "arabic", 0x0780: "thaana", 0x0900: "devanagari", 0x0980: "bengali",
    0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B00: "oriya", 0x0B80: "tamil", 0x0C00: "telugu", 0x0C80: "kannada",
    0x0D00: "malayalam", 0x0D80: "sinhala", 0x0E00: "thai", 0x0E80: "lao", 0x0F00: "tibetan", 0x1000: "myanmar",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x1780: "khmer", 0x1800: "mongolian",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "latin", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul",
    0xD7B0: "latin", 0xF900: "han", 0xFB00: "latin", 0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code point of every letter, 0 for all else; and every code point's script."""
    lower = np.zeros(0x110000, np.uint32)
    for point in range(0x323B0):
        if (c := chr(point)).isalpha():
            lower[point] = ord(c.lower()[0])
    starts = np.array(list(SCRIPT_STARTS))
    names = np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()], np.uint8)
    return lower, names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


@dataclass
class Words:
    """The words of some joined texts: their text, their place, and the n-gram slots of their letters."""

    owner: np.ndarray
    start: np.ndarray  # within the joined texts, in characters
    end: np.ndarray
    script: np.ndarray
    letters: np.ndarray  # places of letters, ascending
    slots: list[np.ndarray]  # per order, one slot for each letter

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        lower, scripts = _letters()
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        folded = lower[points]
        inside = np.concatenate([[False], folded > 0, [False]])
        start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        letters = np.flatnonzero(folded)
        place = letters - np.repeat(start, end - start)  # letters before this one in its word
        hashed, slots = folded[letters].astype(U) + U(1), []
        for back in range(1, max(ORDERS)):
            earlier = np.where(place >= back, folded[np.maximum(letters - back, 0)], 0)
            hashed = hashed * U(0x100000001B3) + earlier
            if back + 1 in ORDERS:
                slots.append((mix(hashed + U(back)) >> U(47)).astype(np.int32))
        edges = np.cumsum([len(t) + 1 for t in texts])
        owner = np.searchsorted(edges, start, side="right")
        return cls(owner, start, end, scripts[points[start]] if len(start) else start, letters, slots)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (slots, languages), log likelihood of an n-gram
    scripts: np.ndarray  # (scripts, languages), whether the language uses the script


def train(documents: DataFrame, per_language: int = TRAINING_PER_LANGUAGE) -> LanguageModel:
    """Learn n-gram frequencies from ``text`` and ``lang``; rows where either is null teach nothing.

    At most about ``per_language`` rows of each language are used, chosen by a
    hash of their text.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    share = F.create_map([F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(table: pa.Table) -> pa.Table:
        slots, scripts = np.zeros(SLOTS, np.int64), np.zeros(len(SCRIPTS), np.int64)
        for first in range(0, len(table), 200):
            words = Words.of(table["text"][first : first + 200].to_pylist())
            for own in words.slots:
                slots += np.bincount(own, minlength=SLOTS)
            scripts += np.bincount(words.script.astype(np.int64), minlength=len(SCRIPTS))
        columns = [table["lang"][:1].to_pylist(), [slots.tobytes()], [scripts.tobytes()]]
        return pa.table(columns, names=["lang", "slots", "scripts"])

    rows = chosen.groupBy("lang").applyInArrow(count, "lang string, slots binary, scripts binary").collect()
    rows.sort(key=lambda row: row.lang)
    slots = np.stack([np.frombuffer(row.slots, np.int64) for row in rows], axis=1) + 0.5
    scripts = np.stack([np.frombuffer(row.scripts, np.int64) for row in rows], axis=1)
    scores = np.log(slots / slots.sum(axis=0))
    return LanguageModel(
        [row.lang for row in rows], scores.astype(np.float32), scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0))
    )


def viterbi(scores: np.ndarray, owner: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word, where a change of label between words of one text costs ``penalty``.

    All texts advance together, one word at a time, the longest first in line.
    """
    if not len(scores):
        return np.empty(0, np.int64)
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(owner) != 0]))
    lengths = np.diff(np.append(firsts, len(owner)))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each step
    best = np.zeros(len(scores), np.int16)  # best label up to the word before
    moved = np.zeros(scores.shape, bool)  # whether a label is better reached from there
    total = scores[firsts].astype(np.float64)
    for step in range(1, lengths[0]):
        n = active[step]
        rows, before = firsts[:n] + step, total[:n]
        top = before.argmax(axis=1)
        change = before[np.arange(n), top][:, None] - penalty
        best[rows], moved[rows] = top, change > before
        total[:n] = np.maximum(before, change) + scores[rows]
    labels = np.empty(len(scores), np.int64)
    current = total.argmax(axis=1)
    for step in range(lengths[0] - 1, -1, -1):
        n = active[step]
        rows = firsts[:n] + step
        labels[rows] = current[:n]
        if step:
            current[:n] = np.where(moved[rows, current[:n]], best[rows], current[:n])
    return labels


def label_words(words: Words, model: LanguageModel, penalty: float) -> np.ndarray:
    """Language number of every word."""
    if not len(words.start):
        return np.empty(0, np.int64)
    lengths = words.end - words.start
    first = np.cumsum(lengths) - lengths
    scores = sum(np.add.reduceat(model.scores.take(slots, axis=0), first, axis=0) for slots in words.slots)
    allowed = model.scripts[words.script]
    scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -1e6)
    return viterbi(scores - scores.max(axis=1, keepdims=True), words.owner, penalty)


def identify(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row of ``documents``.

    ``lang_pred`` is the language with most letters, ``score`` its share of the
    text's letters, ``spans`` the stretches of one language as (start, end,
    lang) in characters. Texts that are null or without a letter, and all texts
    if nothing was learned, are ``und`` with score 0 and no spans. Other columns
    stay; columns of the three new names are replaced.
    """
    kept = documents.drop("lang_pred", "score", "spans")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    fields = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL(fields).fields])
    names = schema.names
    languages = pa.array([*model.languages, UNKNOWN])

    def label(texts: list[str]) -> tuple[pa.Array, pa.Array, pa.Array]:
        words = Words.of(texts)
        if not model.languages:
            words.owner = words.start = words.end = words.owner[:0]
            labels = words.owner
        else:
            labels = label_words(words, model, penalty)
        letters = np.zeros((len(texts), len(model.languages) + 1))
        np.add.at(letters, (words.owner, labels), words.end - words.start)
        total = letters.sum(axis=1)
        most = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
        share = letters[np.arange(len(texts)), most] / np.maximum(1, total)
        first = np.flatnonzero(np.concatenate([[True], (np.diff(words.owner) != 0) | (np.diff(labels) != 0)])[: len(labels)])
        offset = np.cumsum([0, *(len(t) + 1 for t in texts)])[words.owner[first]]
        last = np.append(first[1:], len(labels))[: len(first)] - 1
        spans = pa.StructArray.from_arrays(
            [
                pa.array(words.start[first] - offset, pa.int32()),
                pa.array(words.end[last] - offset, pa.int32()),
                languages.take(pa.array(labels[first])),
            ],
            fields=list(span),
        )
        ends = np.searchsorted(words.owner[first], np.arange(len(texts) + 1))
        return languages.take(pa.array(most)), pa.array(share), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_LETTERS)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(first, last - first)
                if len(part):
                    found = label(pc.fill_null(part["text"], "").to_pylist())
                    yield pa.record_batch([*part.columns, *found], names=names)

    return kept.mapInArrow(tidy(predict), schema)
