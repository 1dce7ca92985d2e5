"""Token counts with a shortcut for words that are tokens themselves.

Before any text is read, every string of the vocabulary is encoded alone; those
that come back as one token are proved to count as one wherever they stand as a
whole word. Only the other words are merged by the tokenizer, once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadlake.llm.pieces import marked_units, piece_model
from roadlake.llm.words import Memo

LIMIT = 4096
COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@lru_cache(maxsize=2)
def _memo(model_file: str, proved: frozenset[str]) -> Memo:
    model = piece_model(model_file)
    return Memo(lambda unit: 1 if unit in proved else len(model.encode_unit(unit)) if unit else 0)


def count_tokens(documents: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_bytes (UTF-8), n_tokens, and whether they exceed ``limit``.

    Counts equal the SentencePiece model's own for the whole text. A null text
    counts as an empty one: no bytes, no tokens. Other columns are ignored;
    repeated rows give repeated results.
    """
    proved = frozenset(piece_model(model_file).pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _memo(model_file, proved)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            units = (marked_units(text.as_py()) if text.is_valid and text.as_py() else [] for text in batch["text"])
            found = pa.array([sum(map(counts.__getitem__, own)) for own in units], pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], sizes, found, pc.greater(found, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(count, COUNTS)
