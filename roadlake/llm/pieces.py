"""SentencePiece encoding and decoding by a forward pass over shared prefixes.

The distinct marked words of a batch are sorted, which walks their trie depth
first. A prefix's state is the last piece of its own encoding; it follows from
the states of shorter prefixes alone, so words with a common prefix share all
its states and only their tails are worked out.

The supported models merge pairs by score. Their encoding of a text is the one
chain of pieces in which every two neighbours, encoded together, stay as they
are. Whether two pieces do is asked of the model once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadlake.llm.grouped import tidy
from roadlake.llm.words import Memo, encode_texts, single_spaced, without_marks

MARK = "▁"  # stands for a space in the model's pieces
_UNITS = re.compile(r" *[^ ]+| +$")
BATCH = 500
REMEMBERED = 400_000  # words whose ids a worker keeps


def marked_units(text: str) -> list[str]:
    """The text with the model's leading space, cut before each space run; no piece spans such a cut."""
    text = text.replace(MARK, " ")
    units = single_spaced(text)
    if units is None:
        return _UNITS.findall(" " + text)
    units[0] = " " + units[0]
    return units


class PieceModel:
    """A score-merging SentencePiece model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=model_file)
        self.bytes: list[bytes] = []
        self.fallback: dict[int, int] = {}
        pieces: dict[str, int] = {}
        for i in range(self.processor.get_piece_size()):
            piece = self.processor.id_to_piece(i)
            if self.processor.is_byte(i):
                self.fallback[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif self.processor.is_control(i) or self.processor.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace(MARK, " ").encode())
                pieces[piece.replace(MARK, " ")] = i
        self.lead = len(self.processor.encode("\n"))
        self.pieces = {piece: i for piece, i in pieces.items() if self.encode_unit(piece) == [i]}
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in self.pieces.items()}
        # Lengths of the pieces that end in the same three characters, longest first.
        sizes: dict[str, set[int]] = {}
        for piece in self.pieces:
            if len(piece) > 2:
                sizes.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.sizes = {end: tuple(sorted(own, reverse=True)) for end, own in sizes.items()}
        # Neighbours inside a piece; a text can be cut between any others, as nothing merges across.
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.together = Memo(self._stay_apart, REMEMBERED)
        self.words: dict[str, bytes] = {}

    def encode_unit(self, unit: str) -> list[int]:
        """The model's own ids of a unit inside a text; a newline in front keeps it from adding a space."""
        return self.processor.encode("\n" + unit)[self.lead :]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        return self.encode_unit(left + right) == [self.pieces[left], self.pieces[right]]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Ids (little-endian 32-bit) of each distinct word, in sorted order."""
        coded, together, sizes = self.coded, self.together, self.sizes
        last: list[str | None] = [None]  # last piece of each prefix; None if it falls back to bytes
        ids: list[bytes] = [b""]
        before = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[max(0, end - 3) : end], (2, 1)):
                    start = end - size
                    if start >= 0 and (piece := word[start:end]) in coded:
                        previous = last[start]
                        if previous is None or together[previous, piece]:
                            last.append(piece)
                            ids.append(ids[start] + coded[piece])
                            break
                else:
                    last.append(None)
                    tail = b"".join(self.fallback[x].to_bytes(4, "little") for x in word[end - 1].encode())
                    ids.append(ids[end - 1] + tail)
            before = word
            yield word, ids[-1]

    def _unit_ids(self, units: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        parts = [without_marks(unit) for unit in units]
        parts = [(a, b) if a and b and a[-1] + b[0] not in self.joined else (a + b, "") for a, b in parts]
        self.words.update(self.encode_words({part for both in parts for part in both} - self.words.keys()))
        return [self.words[a] + self.words[b] for a, b in parts]

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers; null and empty texts have none."""
        texts = pc.replace_substring(pa.array(texts, pa.string()), MARK, " ")
        return encode_texts(texts, self._unit_ids, lambda text: b"".join(self._unit_ids(marked_units(text) if text else [])), " ")

    def decode(self, ids: bytes) -> str:
        """The text of a chain of ids, without the leading space that encoding adds."""
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def encode_pieces(documents: DataFrame, model_file: str, decode: bool = True) -> DataFrame:
    """Add ``token_ids`` (array of int) and, with ``decode``, ``decoded`` (their text) to ``documents``.

    Null and empty texts have no ids and decode to an empty text. The model's
    mark character itself decodes to a space. All other columns stay; columns
    of the two new names are replaced. Rows are handled in batches of ``BATCH``
    texts, so memory does not grow with the table.
    """
    kept = documents.drop("token_ids", "decoded")
    results = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    schema = T.StructType([*kept.schema.fields, *results[: 1 + decode]])
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for part in (batch.slice(i, BATCH) for i in range(0, len(batch), BATCH)):
                encoded = model.encode(part["text"])
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
                flat = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                added = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)]
                if decode:
                    added.append(pa.array(map(model.decode, encoded), pa.string()))
                yield pa.record_batch([*part.columns, *added], names=names)

    return kept.mapInArrow(tidy(encode), schema)
