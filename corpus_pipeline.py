"""Preparing a text corpus for training: language, near duplicates, source mixture, token ids.

Each stage takes (spark, docs, folder) and works on all that its predecessor
kept. Up to the last one, stages return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import language_id, mixing, near_duplicates, pieces
from roadlake.sources.tables import load
from roadlake.workspace import new_folder

LEAST_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found; drop texts without letters or without a main language."""
    own = {name: f"_{name}" for name in ("lang_pred", "score", "spans")}  # a document's own columns of these names stay
    found = language_id.identify(docs.withColumnsRenamed(own), language_id.train(docs)).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SHARE)
    )
    named = found.withColumn("lang", F.col("lang_pred")).drop(*own)
    return named.withColumnsRenamed({new: name for name, new in own.items()}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and documents without an id."""
    groups = near_duplicates.near_duplicates(spark, docs.where("doc_id is not null"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the weighted mixture of all sources; texts hold the words taken."""
    _, fragments = mixing.mix_sources(spark, docs)
    return mixing.mixed_documents(docs, fragments).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(docs, model, decode=False)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("source mixture", mix_to_weights),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    target = new_folder(spark, "corpus")
    docs = load(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
