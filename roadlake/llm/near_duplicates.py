"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 3/4. Such sets share a shingle among the first quarter
of each, in any order common to all; the order here puts frequent shingles
last, so unrelated documents with a common passage seldom meet. Sets that share
such a shingle form a block; blocks of the same sets are one. A signature tree
over each block finds the pairs that may overlap enough. The families that these pairs connect are then
searched again, by trees over their full sets, for the true links.

Equal sets are one leaf, and pairs already known to be connected are skipped,
so a large family of copies costs about as much as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.components import connected_components
from roadlake.llm.grouped import first_rows, tidy, whole_groups
from roadlake.llm.shingles import U, mix, shingle_sets
from roadlake.llm.signature_tree import bitmap, similar_candidates, similar_pairs
from roadlake.workspace import new_folder

SLOTS = 1 << 17  # counters of shingle frequency, whatever the number of shingles
SLICE_POSTINGS = 500_000
BLOCK_SETS = 50_000
MARKS = 1 << 27  # most bits of the table of documents to look at again
EARLY = np.uint32(1 << 31)  # flag on a posting's size, see ``rare_postings``
FAMILY_SHINGLES = 4_000_000
FULL_TYPES = (pa.int64(), pa.int64(), pa.binary())
POSTING = np.dtype([("shingle", "<u4"), ("set", "<i8"), ("size", "<u4")])
SUMMARY = "doc_id long, n_shingles long, set_id long, signature binary, counts binary"


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mix(shingles + U(len(shingles))).sum(dtype=U).astype(np.int64))


def summarise(documents: DataFrame) -> DataFrame:
    """Per document its set's size, name and bitmap; and per task one row of shingle counts."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        names = ["doc_id", "n_shingles", "set_id", "signature", "counts"]
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for shingles in shingle_sets(batch["text"]):
                counts += np.bincount((shingles & U(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                sizes.append(len(shingles))
                ids.append(set_id(shingles) if len(shingles) else None)
                signatures.append(bitmap(shingles) if len(shingles) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.record_batch([batch["doc_id"], *columns, pa.nulls(len(batch), pa.binary())], names=names)
        nothing = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
        yield pa.record_batch([*nothing, pa.array([counts.tobytes()], pa.binary())], names=names)

    return documents.select("doc_id", "text").mapInArrow(tidy(summary), SUMMARY)


def slot_counts(summary: DataFrame) -> np.ndarray:
    """Shingles per slot over all documents: a table of fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    parts = summary.where("counts is not null").select("counts").coalesce(16).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(row.counts, np.int64) for row in parts.collect()), np.zeros(SLOTS, np.int64))


def rare_postings(documents: DataFrame, counts: np.ndarray, slices: int) -> DataFrame:
    """The rarest quarter of every set's shingles, packed by slices of the shingles' range.

    The smaller of two similar sets has their first common shingle within its
    rarest seventh; those postings are flagged ``EARLY``.
    """
    mean = max(1.0, counts.mean())
    level = np.log2(np.maximum(1, counts / mean) ** 2).astype(np.uint8)
    tiles = np.maximum(1, np.ceil((counts - 2 * mean) / BLOCK_SETS)).astype(np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, owners, sizes = [np.empty(0, U)], [], []
            for shingles in shingle_sets(batch["text"]):
                if not len(shingles):
                    continue
                first = len(shingles) - -(-3 * len(shingles) // 4) + 1
                order = np.argsort(level[(shingles & U(SLOTS - 1)).astype(np.int64)], kind="stable")
                chosen.append(shingles[order[:first]])
                owners.append(set_id(shingles))
                early = len(shingles) - -(-6 * len(shingles) // 7) + 1
                sizes.append(len(shingles) | np.where(np.arange(first) < early, EARLY, np.uint32(0)))
            shingle = np.concatenate(chosen)
            owner = np.repeat(np.array(owners, np.int64), list(map(len, sizes)))
            size = np.concatenate([np.empty(0, np.uint32), *sizes]).astype(np.uint32)
            # A very frequent shingle's sets are dealt into tiles, and every two tiles meet in a block of their own.
            copies = tiles[(shingle & U(SLOTS - 1)).astype(np.int64)]
            if len(copies) and copies.max() > 1:
                other = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                shingle, owner, size = (np.repeat(x, copies) for x in (shingle, owner, size))
                copies = np.repeat(copies, copies)
                own = (mix(owner.astype(U)) % copies.astype(U)).astype(np.int64)
                cell = np.minimum(own, other) * copies + np.maximum(own, other)
                shingle = np.where(copies > 1, mix(shingle + cell.astype(U)), shingle)
            part = ((shingle >> U(32)) % U(slices)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            rows = np.empty(len(part), POSTING)
            rows["shingle"], rows["set"], rows["size"] = shingle[order] & U(0xFFFFFFFF), owner[order], size[order]
            found, starts = np.unique(part[order], return_index=True)
            blobs = [piece.tobytes() for piece in np.split(rows, starts[1:])] if len(found) else []
            yield pa.record_batch(
                [pa.array(found, pa.int32()), pa.array(blobs, pa.binary())], names=["slice", "postings"]
            )

    return documents.select("text").mapInArrow(tidy(pack), "slice int, postings binary")


def shared_blocks(postings: DataFrame, slices: int) -> DataFrame:
    """``(block, set_id, size)`` of sets that share a rare shingle with another set of fitting size.

    Near copies share many shingles. A block is named by its sets, so that those
    which the same sets form for other shingles fall together.
    """

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.empty(0, POSTING)]
        for batch in batches:
            parts += [np.frombuffer(rows, POSTING) for rows in batch["postings"].to_pylist()]
        rows = np.concatenate(parts)
        del parts
        size, early = (rows["size"] & ~EARLY).astype(np.int64), rows["size"] >= EARLY
        order = np.lexsort((rows["set"], size, rows["shingle"]))
        order = order[first_rows(rows["shingle"][order], rows["set"][order])]
        rows, size, early = rows[order], size[order], early[order]
        # Keep a set with the nearest smaller one that is early, and an early one with the next larger.
        here = np.arange(len(rows))
        before = np.maximum.accumulate(np.where(early, here, -1))
        before = np.concatenate([[-1], before])[: len(rows)]
        near = lambda a, b: (rows["shingle"][a] == rows["shingle"][b]) & (4 * size[a] >= 3 * size[b])
        after = np.minimum(here + 1, len(rows) - 1)
        keep = ((before >= 0) & near(before, here)) | (early & (after > here) & near(here, after))
        rows, size = rows[keep], size[keep]
        starts = first_rows(rows["shingle"])
        if not len(starts):
            return
        lengths = np.diff(np.append(starts, len(rows)))
        names = mix(np.add.reduceat(mix(rows["set"].astype(U)), starts) + lengths.astype(U))
        new = np.zeros(len(starts), bool)
        new[np.unique(names, return_index=True)[1]] = True
        new, block = np.repeat(new, lengths), np.repeat(names.astype(np.int64), lengths)
        yield pa.record_batch([block[new], rows["set"][new], size[new]], names=["block", "set_id", "size"])

    spread = postings.repartitionById(slices, F.col("slice"))
    return spread.mapInArrow(tidy(share), "block long, set_id long, size long").distinct()


def search_blocks(members: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` that connect all sets which the trees of the blocks leave possible.

    ``members`` has block, set_id, size and signature.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            sets = table["set_id"].to_numpy()
            rows = similar_candidates(
                table["block"].to_numpy(), table["size"].to_numpy(), sets, table["signature"].to_pylist()
            )
            found = np.unique(np.sort(sets[rows], axis=1), axis=0)
            yield pa.record_batch([found[:, 0].copy(), found[:, 1].copy()], names=["a", "b"])

    ordered = members.repartition("block").sortWithinPartitions("block", "size", "set_id")
    return ordered.mapInArrow(tidy(search), "a long, b long").distinct()


def marks(ids: DataFrame, column: str) -> np.ndarray:
    """A table of bits, at most ``MARKS``, with those of all ``ids`` set; other ids' bits are mostly clear."""
    bits = min(MARKS, 1 << max(16, (8 * ids.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(bits, bool)
        for batch in batches:
            table[mix(batch[column].to_numpy().astype(U)) % U(bits)] = True
        yield pa.record_batch([pa.array([np.packbits(table).tobytes()], pa.binary())], names=["bits"])

    table = np.zeros(bits // 8, np.uint8)
    for row in ids.select(column).coalesce(8).mapInArrow(mark, "bits binary").collect():
        table |= np.frombuffer(row.bits, np.uint8)
    return table


def family_links(documents: DataFrame, sets: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of similar sets that connect every family (node, component) as far as links do.

    Each full set travels once to its family. A family with very many shingles
    is dealt into tiles, and every two tiles meet.
    """
    wanted = families.select(F.col("node").alias("set_id"), "component").join(
        sets.select("set_id", "doc_id", "n_shingles"), "set_id"
    )
    # Texts stay where they are: each task picks those that may be wanted and passes on their sets.
    table = marks(wanted, "doc_id")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = mix(pc.fill_null(batch["doc_id"], 0).to_numpy().astype(U)) % U(8 * len(table))
            asked = (table[place >> U(3)] >> (U(7) - (place & U(7))).astype(np.uint8)) & 1
            part = batch.filter(pa.array(asked.astype(bool)))
            found = [(d, set_id(s), s.tobytes()) for d, s in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"]))]
            arrays = [pa.array(x, t) for x, t in zip(zip(*found) if found else ([],) * 3, FULL_TYPES, strict=True)]
            yield pa.record_batch(arrays, names=["doc_id", "set_id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 2_000):
            cells, ids, raw = table["cell"].to_numpy(), table["set_id"].to_numpy(), table["shingles"].to_pylist()
            starts = first_rows(cells)
            found = [np.empty((0, 2), np.int64)]
            for first, last in zip(starts, [*starts[1:], len(cells)], strict=True):
                keep = first + np.unique(ids[first:last], return_index=True)[1]  # repeated rows of one document
                if len(keep) > 1:
                    found.append(ids[keep][similar_pairs([np.frombuffer(raw[i], U) for i in keep])])
            pairs = np.concatenate(found)
            yield pa.record_batch([pairs[:, 0].copy(), pairs[:, 1].copy()], names=["a", "b"])

    tiles = wanted.groupBy("component").agg(F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES).alias("tiles"))
    own = F.pmod(F.xxhash64("set_id"), "tiles")
    dealt = wanted.join(tiles, "component").select("set_id", "doc_id", "component", own.alias("own"), "tiles")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    cell = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    shingles = documents.select("doc_id", "text").mapInArrow(tidy(full), "doc_id long, set_id long, shingles binary")
    cells = shingles.join(dealt.select("set_id", "doc_id", cell.alias("cell")), ["doc_id", "set_id"])
    cells = cells.select("cell", "set_id", "shingles").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(tidy(link), "a long, b long").distinct()


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links lead to, itself included.
    A text with fewer than five words is one shingle; one without words, or
    null, has none and links with nothing. Rows that repeat a doc_id with other
    texts link through each of them. Other columns are ignored; an empty table
    gives an empty result.
    """
    folder = new_folder(spark, "near-duplicates")

    def kept(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    summary = kept("summary", summarise(documents))
    counts = slot_counts(summary)
    rows = summary.where("counts is null")
    slices = max(1, int(counts.sum() // 4 // SLICE_POSTINGS))
    blocks = kept("blocks", shared_blocks(rare_postings(documents, counts, slices), slices))
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    members = blocks.join(sets.select("set_id", "signature"), "set_id")
    families = connected_components(spark, kept("possible", search_blocks(members)))
    labels = connected_components(spark, kept("links", family_links(documents, sets, families)))
    named = rows.join(labels, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    first = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return named.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )
