"""Token-id files: one compressed frame per document, all sharing one trained dictionary.

A file holds, in ascending document order, the header ``MAGIC``, the SHA-256
of its dictionary, one zstandard frame per document, an index (document ids,
frame offsets, id counts) and the index's place. A short document is read by
one seek and one small frame; the shared dictionary keeps such frames small.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.shards import commit, hashed_sample, key_bounds, open_folder, shard_column
from roadlake.llm.words import Memo, encode_texts, without_marks

MAGIC = b"TOKENIDS"
END_ID = 0
DICTIONARY_BYTES = 65_536
TRAINING_DOCUMENTS = 2_000
SHARD_BYTES = 64_000_000
FRAMES = "doc_id long, shard int, n_tokens long, frame binary"
STAGED = "temporary string, file string, shard long, documents long, ids long"


def _byte_characters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (x for x in range(256) if x not in printable)
    return {x: chr(x) for x in printable} | {x: chr(256 + i) for i, x in enumerate(others)}


@lru_cache(maxsize=4)
def _encoder(tokenizer_file: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model, characters = tokenizer.model, _byte_characters()
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def ids(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def unit(text: str) -> bytes:
        if any(map(text.__contains__, added)):
            return ids(text)
        # Letters behind at most one space are never cut before merging, so the merges alone decide.
        if text.removeprefix(" ").isalpha():
            merged = model.tokenize(text.encode().decode("latin-1").translate(characters))
            return b"".join([token.id.to_bytes(4, "little") for token in merged])
        return ids(text)

    memo = Memo(unit)

    def unit_ids(units: list[str]) -> list[bytes]:
        found = []
        for text in units:
            # Marks after a letter are always tokens of their own.
            core, marks = without_marks(text)
            apart = marks and core[-1:].isalpha() and not any(map(text.__contains__, added))
            found.append(memo[core] + memo[marks] if apart else memo[text])
        return found

    return ids, unit_ids, memo


def encode_all(texts: pa.Array, tokenizer_file: str) -> list[bytes]:
    """Ids of whole texts as little-endian 32-bit integers, with the end id appended to each."""
    whole, unit_ids, _ = _encoder(tokenizer_file)
    end = struct.pack("<I", END_ID)
    return [ids + end for ids in encode_texts(texts, unit_ids, whole)]


def encode(text: str | None, tokenizer_file: str) -> bytes:
    """Ids of one whole text, as ``encode_all`` gives them."""
    return encode_all(pa.array([text], pa.string()), tokenizer_file)[0]


def train_dictionary(documents: DataFrame, tokenizer_file: str) -> bytes:
    """A zstandard dictionary of serialized id arrays, trained on about ``TRAINING_DOCUMENTS`` documents.

    A hash of their ids picks the documents. The choice affects only how small
    the frames get. Too few documents give an empty dictionary.
    """
    chosen = hashed_sample(documents, "doc_id", TRAINING_DOCUMENTS)

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [own[:DICTIONARY_BYTES] for own in encode_all(batch["text"], tokenizer_file)]
            yield pa.record_batch([pa.array(ids, pa.binary())], names=["ids"])

    arrays = chosen.select("text").mapInArrow(samples, "ids binary").toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(spark: SparkSession, documents: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Encode every whole text of ``documents`` (doc_id, text) into files under ``folder``; return the manifest.

    Null and empty texts hold only the end id. Documents lie in ascending
    doc_id order across and within files; rows that repeat a doc_id are all
    kept. An empty table gives an empty manifest.
    """
    documents = documents.select("doc_id", "text")
    trained = train_dictionary(documents, tokenizer_file)
    digest = hashlib.sha256(trained).digest()
    store, root = open_folder(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(trained)
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-text_bytes // SHARD_BYTES))
    bounds = key_bounds(documents, "doc_id", shards)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(trained), write_content_size=True)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                ids = encode_all(part["text"], tokenizer_file)
                sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.record_batch(
                    [part["doc_id"], part["shard"], sizes, pa.array(map(pack.compress, ids), pa.binary())],
                    names=["doc_id", "shard", "n_tokens", "frame"],
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        keys, offsets, sizes, place, shard, out = [], [], [], len(MAGIC) + len(digest), None, None
        temporary = f"{uuid.uuid4().hex}.tmp"
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                shard, out = batch["shard"][0].as_py(), store.open_output_stream(f"{root}/{temporary}")
                out.write(MAGIC + digest)
            lengths = pc.binary_length(batch["frame"]).to_numpy()
            keys.append(batch["doc_id"].to_numpy())
            sizes.append(batch["n_tokens"].to_numpy())
            offsets.append(place + np.cumsum(lengths) - lengths)
            place += int(lengths.sum())
            out.write(b"".join(batch["frame"].to_pylist()))
        if out is not None:
            index = np.concatenate([np.concatenate(x) for x in (keys, offsets, sizes)]).astype("<i8")
            out.write(index.tobytes() + struct.pack("<QQ", place, len(index) // 3))
            out.close()
            row = [temporary, f"ids-{shard:06d}.bin", shard, len(index) // 3, int(np.concatenate(sizes).sum())]
            yield pa.record_batch([pa.array([x]) for x in row], names=["temporary", "file", "shard", "documents", "ids"])

    encoded = documents.withColumn("shard", shard_column("doc_id", bounds)).mapInArrow(frames, FRAMES)
    ranges = encoded.repartitionById(shards, F.col("shard")).sortWithinPartitions("doc_id", "frame")
    staged = ranges.mapInArrow(write, STAGED)
    return commit(spark, staged, folder)


class TokenFile:
    """Reads one file of ids; documents come singly by id or in file order."""

    def __init__(self, folder: str, name: str) -> None:
        store, root = open_folder(folder)
        self.source = store.open_input_file(f"{root}/{name}")
        size = self.source.size()
        head = self.source.read_at(len(MAGIC) + 32, 0)
        if head[: len(MAGIC)] != MAGIC:
            raise ValueError(f"{name} is no token-id file")
        with store.open_input_stream(f"{root}/{head[len(MAGIC) :].hex()}.dictionary") as stream:
            trained = stream.read()
        if hashlib.sha256(trained).digest() != head[len(MAGIC) :]:
            raise ValueError(f"the dictionary of {name} has changed")
        self.unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(trained))
        self.end, count = struct.unpack("<QQ", self.source.read_at(16, size - 16))
        index = np.frombuffer(self.source.read_at(24 * count, self.end), "<i8").reshape(3, count)
        self.doc_ids, self.offsets, self.sizes = index

    def _frame(self, row: int) -> bytes:
        end = self.offsets[row + 1] if row + 1 < len(self.offsets) else self.end
        return self.source.read_at(int(end - self.offsets[row]), int(self.offsets[row]))

    def document(self, doc_id: int) -> np.ndarray:
        """Ids of one document, by one seek; KeyError if the file lacks it."""
        row = int(np.searchsorted(self.doc_ids, doc_id))
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return np.frombuffer(self.unpack.decompress(self._frame(row)), "<u4")

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        for row, doc_id in enumerate(self.doc_ids):
            yield int(doc_id), self.unpack.decompress(self._frame(row))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((n, s) for b in batches for n, s in zip(b["file"].to_pylist(), b["start"].to_pylist())):
            source = TokenFile(folder, name)
            sums = np.fromiter((zlib.crc32(ids) for _, ids in source), np.int64, len(source.doc_ids))
            starts = start + np.cumsum(source.sizes) - source.sizes
            yield pa.record_batch(
                [source.doc_ids, starts, source.sizes, sums], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    # One row per file, so this window is small whatever the files hold.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    spread = files.repartitionById(max(1, manifest.count()), F.col("shard").cast("int"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
