"""Finding licence notices in texts, on single lines or wrapped over several.

A logistic regression over hashed word n-grams gives every paragraph a licence
family or "unknown". It learns from varied licence notices and from ordinary
paragraphs of the corpus; paragraphs held back from the fit then calibrate how
sure it must be to prefer a family to "unknown". What it reports is confirmed
by comparison with the family's known notices. A notice may offer several
licences: besides the likeliest family, all that it names are compared.

Every line is judged alone and joined with the lines after it, as far as a
known notice could reach. Comment marks are no words, so they do not matter.
"""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.licence_templates import NAMES, TEMPLATES
from roadlake.llm.shards import hashed_sample
from roadlake.llm.shingles import CHUNK_BYTES, U, mix, word_hashes

SLOTS = 1 << 15
ORDERS = 3
TRAINING_DOCUMENTS = 3_000
TRAINING_PARAGRAPHS = 8_000
PENALTY = 1e-4  # on the squares of the classifier's weights
VARIANTS = 60  # altered copies of every known notice
CONFIRMED = 0.6  # share of a notice's word pairs that a paragraph must hold
FIELDS = "licences array<struct<family: string, probability: double, similarity: double, paragraph: int>>"
_WORD = re.compile(r"[a-z0-9]+")


def ngram_slots(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """For each order, the slots of the n-grams that start at every word; ``SLOTS`` where one would leave its text."""
    slots, run = [], np.zeros(len(words), U)
    for order in range(ORDERS):
        last = max(0, len(words) - order)
        run = mix(run[:last] * U(3) + words[order:])
        found = np.full(len(words), SLOTS, np.int64)
        found[:last] = np.where(text[order:] == text[:last], (run >> U(49)).astype(np.int64), SLOTS)
        slots.append(found)
    return slots


def plain_words(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the line that holds each; ``starts`` are the lines' first bytes. Punctuation counts as space."""
    return word_hashes(np.frombuffer(data.translate(_PLAIN), np.uint8), np.append(starts, len(data)))


_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def pairs(text: str) -> set[tuple[str, ...]]:
    words = ["", *_WORD.findall(text.lower()), ""]
    return set(zip(words[:-1], words[1:], strict=True))


@cache
def _notices(family: str) -> list[set[tuple[str, ...]]]:
    """Word pairs of a family's known notices, the ends left out."""
    return [{p for p in pairs(notice) if all(p)} for notice in TEMPLATES[family]]


@cache
def longest_notice() -> int:
    return max(len(_WORD.findall(notice.lower())) for notices in TEMPLATES.values() for notice in notices)


def similarity(own: set[tuple[str, ...]], family: str) -> float:
    """Largest share of a known notice's word pairs that a text's ``own`` pairs hold."""
    return max(len(notice & own) / max(1, len(notice)) for notice in _notices(family))


def named(text: str) -> list[str]:
    """The families whose licences a text names."""
    words = " ".join(_WORD.findall(text.lower()))
    return [family for family, name in _NAMES.items() if name.search(words)]


_NAMES = {family: re.compile(name) for family, name in NAMES.items()}


def resembles_a_notice(text: str) -> bool:
    own = pairs(text)
    return any(similarity(own, family) >= CONFIRMED / 2 for family in TEMPLATES)


@dataclass
class LicenceModel:
    families: list[str]
    weights: np.ndarray  # (slots, families and unknown)
    offsets: np.ndarray
    slope: float  # calibration of the margin over "unknown"
    shift: float

    def passages(self, words: np.ndarray, line: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of neighbouring lines that are likely notices, shorter runs first.

        ``line`` and ``text`` tell where each word stands. Yields arrays of the
        first and last line, the likeliest family, and the calibrated
        probability that the run is no unknown text. Lines without words are
        passed over. The lines between first and last have no more words than
        the longest known notice, so a wrapped notice always has its run.
        """
        if not len(words):
            return
        begin = np.flatnonzero(np.concatenate([[True], np.diff(line) != 0]))
        end, line, own = np.append(begin[1:], len(words)), line[begin], text[begin]
        # The last column counts n-grams; the last row stands for none.
        table = np.pad(np.column_stack([self.weights, np.ones(SLOTS, np.float32)]), ((0, 1), (0, 0)))
        sums, leaving = np.zeros((len(begin), table.shape[1])), np.zeros((len(begin), table.shape[1]))
        for order, slots in enumerate(ngram_slots(words, text)):
            sums += np.add.reduceat(table[slots], begin, axis=0)
            for back in range(1, order + 1):  # n-grams that start up to a line's end and reach beyond it
                at = end - back
                inside = (at >= 0) & (text[at] == own)
                leaving[inside] += table[slots[at[inside]]]
        sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(sums, axis=0)])
        first = last = np.arange(len(begin))
        while len(first):
            total = sums[last + 1] - sums[first] - leaving[last]
            scores = total[:, :-1] / np.sqrt(np.maximum(1, total[:, -1:])) + self.offsets
            margin = scores[:, :-1].max(axis=1) - scores[:, -1]
            known = 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))
            sure = np.flatnonzero(known >= 0.5)
            yield line[first[sure]], line[last[sure]], scores[sure, :-1].argmax(axis=1), known[sure]
            first, last = first[last + 1 < len(begin)], last[last + 1 < len(begin)] + 1
            near = (own[last] == own[first]) & (begin[last] - end[first] <= longest_notice())
            first, last = first[near], last[near]


def _examples(ordinary: list[str]) -> list[tuple[int, str]]:
    """Altered licence notices by family, and unknown paragraphs, some of them made of licence words."""
    rng = random.Random(11)
    fillers = [w for text in ordinary[:500] for w in text.split()[:20]] or ["text"]
    families = list(TEMPLATES)
    rows = [(len(families), text) for text in ordinary]
    for label, family in enumerate(families):
        for notice in TEMPLATES[family]:
            rows.append((label, notice))
            for _ in range(VARIANTS):
                words = [w for w in notice.split() if rng.random() > 0.04]
                at = rng.choice([0, len(words)])
                words[at:at] = rng.choices(fillers, k=rng.choice([0, 0, 2, 8]))
                rows.append((label, " ".join(words)))
                mixed = rng.sample(notice.split(), k=max(1, len(notice.split()) // 2)) + rng.choices(fillers, k=8)
                rng.shuffle(mixed)
                rows.append((len(families), " ".join(mixed)))
    return rows


def _calibrate(margin: np.ndarray, known: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best maps margins to being known."""
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    goal = np.where(known, (known.sum() + 1) / (known.sum() + 2), 1 / ((~known).sum() + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(curve, x.T @ (p - goal) + 1e-3 * (fit - [1.0, 0.0]))
    return float(fit[0]), float(fit[1])


def _gradient_steps(loss, start: np.ndarray, steps: int = 60, memory: int = 8) -> np.ndarray:
    """Minimise a smooth convex ``loss`` (value and gradient) by L-BFGS steps with backtracking."""
    x, history = start, []
    value, slope = loss(x)
    for _ in range(steps):
        way, parts = slope.copy(), []
        for moved, bent in reversed(history):
            part = (moved @ way) / (moved @ bent)
            parts.append(part)
            way -= part * bent
        if history:
            moved, bent = history[-1]
            way *= (moved @ bent) / (bent @ bent)
        for (moved, bent), part in zip(history, reversed(parts), strict=True):
            way += (part - (bent @ way) / (moved @ bent)) * moved
        length, gain = 1.0, slope @ way
        while length > 1e-6:
            new_value, new_slope = loss(x - length * way)
            if new_value <= value - 1e-4 * length * gain:
                break
            length /= 2
        else:
            break
        moved, bent = -length * way, new_slope - slope
        if moved @ bent > 0:
            history = [*history[1 - memory :], (moved, bent)]
        done = value - new_value < 1e-7 * value
        x, value, slope = x + moved, new_value, new_slope
        if done:
            break
    return x


def fit_classifier(examples: list[tuple[int, str]]) -> LicenceModel:
    """Multinomial logistic regression on (label, paragraph); every fifth one is held back and calibrates it."""
    classes, labels, rows, slots, values = len(TEMPLATES) + 1, [], [], [], []
    for row, (label, text) in enumerate(examples):
        own = np.concatenate(ngram_slots(*plain_words(text.encode(), np.zeros(1, np.int64))))
        found, counts = np.unique(own[own < SLOTS], return_counts=True)
        labels.append(label)
        rows.append(np.full(len(found), row))
        slots.append(found)
        values.append(counts / np.sqrt(max(1, counts.sum())))
    row, slot, value, label = np.concatenate(rows), np.concatenate(slots), np.concatenate(values), np.array(labels)
    n, held = len(label), np.arange(len(label)) % 5 == 0
    truth = np.eye(classes)[label]

    def scores(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(row, w[slot] * value, n) for w in weights], axis=1) + offsets

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, offsets = x[classes:].reshape(classes, SLOTS), x[:classes]
        found = scores(weights, offsets)
        found -= found.max(axis=1, keepdims=True)
        likely = np.exp(found)
        total = likely.sum(axis=1, keepdims=True)
        missed = np.where(held[:, None], 0, likely / total - truth) / (~held).sum()
        bent = np.stack([np.bincount(slot, m[row] * value, SLOTS) for m in missed.T]) + PENALTY * weights
        surprise = (np.log(total[:, 0]) - found[np.arange(n), label])[~held].mean()
        return surprise + PENALTY / 2 * (weights**2).sum(), np.concatenate([missed.sum(axis=0), bent.ravel()])

    x = _gradient_steps(loss, np.zeros(classes * (SLOTS + 1)))
    weights, offsets = x[classes:].reshape(classes, SLOTS), x[:classes]
    seen = scores(weights, offsets)[held]
    curve = _calibrate(seen[:, :-1].max(axis=1) - seen[:, -1], label[held] < len(TEMPLATES))
    return LicenceModel(list(TEMPLATES), weights.T.astype(np.float32), offsets, *curve)


def train(documents: DataFrame) -> LicenceModel:
    """Fit the classifier; about ``TRAINING_PARAGRAPHS`` paragraphs of ``documents`` show what ordinary ones are.

    They are drawn from all paragraphs of about ``TRAINING_DOCUMENTS`` whole
    texts, a repeated one once. Those that resemble a known notice are left out
    of the fit, which one executor task does. An empty corpus gives a classifier
    that knows only the notices.
    """
    texts = documents.select("text").where("text is not null")
    lines = hashed_sample(texts, "text", TRAINING_DOCUMENTS).select(F.explode(F.split("text", "\n")).alias("line"))
    chosen = hashed_sample(lines.where(F.length(F.trim("line")) > 0).distinct(), "line", TRAINING_PARAGRAPHS)
    none = documents.sparkSession.range(1).select(F.lit(None).cast("string").alias("line"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary = sorted(line for batch in batches for line in batch["line"].to_pylist() if line is not None)
        model = fit_classifier(_examples([line for line in ordinary if not resembles_a_notice(line)]))
        yield pa.record_batch([pa.array([pickle.dumps(model)])], names=["model"])

    return pickle.loads(chosen.union(none).repartition(1).mapInArrow(fit, "model binary").first().model)


def _holds_a_run(runs: dict[int, tuple[int, float]], first: int, last: int) -> bool:
    return any(at in runs and runs[at][0] <= last for at in range(first, last + 1))


def _joined(runs: dict[int, tuple[int, float]]) -> list[tuple[int, int, float]]:
    """Runs (first line: last line, probability) as (first, last, probability); those that share lines are one notice."""
    joined: list[tuple[int, int, float]] = []
    for first, (last, known) in sorted(runs.items()):
        if joined and first <= joined[-1][1]:
            start, end, other = joined.pop()
            first, last, known = start, max(end, last), max(other, known)
        joined.append((first, last, known))
    return joined


def find_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``licences`` to every row of ``documents``: the confirmed notices of its text, in order.

    A notice has its family, the calibrated probability, its similarity to a
    known notice (as far as the fewest lines that confirm it hold one), and the
    number of its first paragraph (from 0; paragraphs end with newlines). Null and empty texts have none. Other columns stay; one
    named ``licences`` is replaced.
    """
    kept = documents.drop("licences")
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL(FIELDS).fields])
    names = schema.names
    notice = pa.list_(
        pa.struct([("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64()), ("paragraph", pa.int32())])
    )

    def notices(texts: list[str]) -> list[list[dict]]:
        raw = [text.encode() + b"\n" for text in texts]
        data = b"".join(raw)
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
        starts = np.concatenate([[0], ends[:-1]])
        firsts = np.searchsorted(starts, np.concatenate([[0], np.cumsum(list(map(len, raw)))[:-1]]))
        owner = np.searchsorted(firsts, np.arange(len(starts)), side="right") - 1
        words, line = plain_words(data, starts)
        runs: dict[str, dict[int, tuple[int, float]]] = {name: {} for name in model.families}
        for passages in model.passages(words, line, owner[line]):
            for first, last, family, known in zip(*(a.tolist() for a in passages), strict=True):
                text = data[starts[first] : ends[last]].decode()
                for name in {model.families[family], *named(text)}:
                    if not _holds_a_run(runs[name], first, last) and similarity(pairs(text), name) >= CONFIRMED:
                        runs[name][first] = last, known
        found: list[list[dict]] = [[] for _ in texts]
        for name, own in runs.items():
            for first, last, known in _joined(own):
                like = similarity(pairs(data[starts[first] : ends[last]].decode()), name)
                row = {"family": name, "probability": known, "similarity": like, "paragraph": first - firsts[owner[first]]}
                found[owner[first]].append(row)
        return [sorted(rows, key=lambda row: row["paragraph"]) for rows in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(first, last - first)
                if len(part):
                    found = notices(pc.fill_null(part["text"], "").to_pylist())
                    yield pa.record_batch([*part.columns, pa.array(found, notice)], names=names)

    return kept.mapInArrow(scan, schema)
