"""Mixing sources to target weights by drawing fixed-length blocks.

The texts of a source, one after the other, are cut into blocks of equally many
words. Every output shard draws how many of its slots each source fills. A
source's slots run on from shard to shard and map to its blocks through a
pseudorandom permutation of the block numbers, one permutation for each pass
over the source; so nothing repeats before everything was used. Joining slots
and texts on the block number gives the mixture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.grouped import tidy
from roadlake.llm.shingles import U, mix
from roadlake.workspace import new_folder

BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
_WORDS = re.compile(WORD)
WEIGHTS = (5.0, 2.0, 1.0)
GROWTH = 1.5
MOST_PASSES = 2


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MOST_PASSES) -> np.ndarray:
    """Share ``total`` by weight; no source gets more than ``most`` times its size, the others get the excess."""
    limits, found = most * sizes.astype(float), np.zeros(len(sizes))
    open_ = sizes > 0
    while open_.any():
        left = max(0.0, total - found[~open_].sum())
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= limits)
        if not full.any():
            found[open_] = share[open_]
            break
        found[full] = limits[full]
        open_ &= ~full
    return found


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom permutation of ``0 .. size - 1`` that ``key`` chooses.

    A Feistel cipher permutes the next power of four; values beyond the size
    are enciphered again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(2, size)) / 2)).astype(U)
    low, found = (U(1) << half) - U(1), index.astype(U)
    beyond = np.arange(len(found))
    while len(beyond):
        x, h, m = found[beyond], half[beyond], low[beyond]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(key[beyond].astype(U) + U(turn))) & m)
        found[beyond] = (left << h) | right
        beyond = beyond[found[beyond] >= size[beyond].astype(U)]
    return found.astype(np.int64)


def draw_shards(slots: np.ndarray, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per output shard, how many slots each source fills: a multinomial draw that meets the totals exactly."""
    rng, left, shard = np.random.default_rng(seed), slots.astype(np.int64).copy(), 0
    while left.sum():
        size, drawn = min(SHARD_SLOTS, int(left.sum())), np.zeros_like(left)
        pool, need = int(left.sum()), size
        for source, there in enumerate(left):
            # Given the slots still open, one source's count against all later ones.
            drawn[source] = rng.hypergeometric(there, pool - there, need) if need and there else 0
            pool, need = pool - int(there), need - int(drawn[source])
        left -= drawn
        yield shard, drawn
        shard += 1


def _located(documents: DataFrame) -> DataFrame:
    """Each row's size and the words of its source before it, summed over ranges so that no task holds a source."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4096))
    rows = documents.withColumn("part", part)
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", "part").orderBy("doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        parts, ["source_no", "part"]
    )


def mix_sources(
    spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """Draw a mixture of ``GROWTH`` times all words; return (rows, fragments).

    Sources, in order of code points with null last, weigh ``weights``, again
    and again. ``rows`` has one row per document: row (its number), doc_id,
    source, size (words), source_size, target. ``fragments`` has the words that
    the mixture takes: row, shard, slot, pass (0, or 1 for repeats), first and
    words (a stretch of the document's words). A document without words is
    never taken. There is one entry per source on the driver, nothing that grows with the rows.
    The same rows and seed give the same mixture.
    """
    folder = new_folder(spark, "mixture")
    sized = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count("text").alias("size"))
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = np.array([row["size"] for row in found], np.int64)
    share = np.resize(np.array(weights), len(sizes))
    target = targets(sizes, share, GROWTH * sizes.sum())
    blocks = -(-sizes // BLOCK_WORDS)
    # By the source's mean block, as the last one is seldom full; so small sources get their share, too.
    slots = np.rint(target * blocks / np.maximum(1, sizes)).astype(np.int64)
    slots = np.clip(slots, (target > 0).astype(np.int64), MOST_PASSES * blocks)
    table = spark.createDataFrame(
        [(i, r.source, int(r["size"]), float(t)) for i, (r, t) in enumerate(zip(found, target, strict=True))],
        "source_no int, source string, source_size long, target double",
    )
    named = sized.join(table.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = _located(named).select(
        F.struct("source_no", (F.col("base") + F.col("inside")).alias("at"), "doc_id", "text_hash").alias("row"),
        "doc_id", "source", "size", "source_size", "target",
    )

    # One row per shard and source: the run of slots that the source fills there.
    runs, filled = [], np.zeros_like(slots)
    for shard, drawn in draw_shards(slots, seed):
        runs += [(shard, i, int(filled[i]), int(n), int(blocks[i])) for i, n in enumerate(drawn) if n]
        filled += drawn
    plan = spark.createDataFrame(runs, "shard int, source_no int, first long, slots long, blocks long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "source_no", "slot", "pass", "block"]
        for batch in batches:
            for shard, source, first, n, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slot = first + np.arange(n)
                turn, size = slot // size, np.full(n, size)
                block = permuted(slot % size, size, turn * 1_000_003 + source * 7919 + seed)
                columns = [np.full(n, shard, np.int32), np.full(n, source, np.int32), slot, turn.astype(np.int32), block]
                yield pa.record_batch(columns, names=names)

    spread = plan.repartition(spark.sparkContext.defaultParallelism, "shard", "source_no")
    drawn = spread.mapInArrow(place, "shard int, source_no int, slot long, pass int, block long")
    start, size = F.col("row.at"), F.col("size")
    cut = rows.where("size > 0").select(
        "row", "size", "row.source_no",
        F.explode(F.sequence(F.floor(start / BLOCK_WORDS), F.floor((start + size - 1) / BLOCK_WORDS))).alias("block"),
    )
    first = F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - start)
    last = F.least(size, (F.col("block") + 1) * BLOCK_WORDS - start)
    # The plan's few rows stand for all slots, so Spark would take the slots for a small table.
    fragments = cut.join(drawn.hint("merge"), ["source_no", "block"]).select(
        "row", "shard", "slot", "pass", first.alias("first"), (last - first).alias("words")
    )
    return rows, fragments


def taken_words(rows: DataFrame, fragments: DataFrame) -> DataFrame:
    """Per document its size, source_size, target, and the words that the mixture takes, repeats counted."""
    taken = fragments.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"), "source",
    )


def _cut(text: str, parts: list[dict]) -> str:
    """The words of ``parts`` (first, words; ascending) with the white space between them; a newline joins gaps."""
    spans = [m.span() for m in _WORDS.finditer(text)]
    kept: list[list[int]] = []
    for part in parts:
        last = part["first"] + part["words"]
        if kept and kept[-1][1] == part["first"]:
            kept[-1][1] = last
        else:
            kept.append([part["first"], last])
    if kept == [[0, len(spans)]]:
        return text
    return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in kept)


def mixed_documents(documents: DataFrame, fragments: DataFrame) -> DataFrame:
    """The mixture as rows like those of ``documents``, each with the part of its text that was taken.

    A document of which words repeat gives a second row with those words. Rows
    belong to what was taken by doc_id, null included, and text; rows alike in both
    share it. Nothing taken, nothing returned.
    """
    parts = "taken_parts"
    while parts in documents.columns:
        parts = f"_{parts}"
    owner = F.col("row.doc_id").alias("_doc_id"), F.col("row.text_hash").alias("_text_hash"), F.col("pass").alias("_pass")
    taken = fragments.groupBy(*owner).agg(F.array_sort(F.collect_list(F.struct("first", "words"))).alias(parts))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    joined = documents.join(taken, same).select(*documents.columns, parts)
    at = documents.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(_cut, batch["text"].to_pylist(), batch[parts].to_pylist())
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns([parts])

    return joined.mapInArrow(tidy(cut), documents.schema)
