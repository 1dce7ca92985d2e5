"""Each operator applied to its whole table, as a job that takes (spark, folder).

Tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import (
    language_id,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    pieces,
    token_counts,
    token_files,
    topk,
    url_filters,
    warc,
    whitening,
)
from roadlake.sources.tables import load
from roadlake.workspace import new_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as byte-level token ids and describe each document as read back."""
    target = new_folder(spark, "token-ids")
    documents = load(spark, folder, "documents")
    manifest = token_files.write_token_files(spark, documents, target, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(manifest, target)


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth embedding."""
    vectors = load(spark, folder, "embeddings")
    return topk.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    documents = load(spark, folder, "documents").select("doc_id", "text")
    return licences.find_licences(documents, licences.train(documents)).drop("text")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    documents = load(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_pieces(documents, tokenizer_file("piece_bpe_32k.model")).drop("text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages as WARC archives and describe each page as read back."""
    target = new_folder(spark, "archives")
    manifest = warc.write_archives(spark, load(spark, folder, "pages"), target)
    return warc.read_archives(manifest, target, payload=False).drop("url", "payload")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding."""
    vectors = load(spark, folder, "embeddings")
    return neighbours.nearest(spark, vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that copy each other, exactly or nearly."""
    return near_duplicates.near_duplicates(spark, load(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mixture of all sources takes."""
    return mixing.taken_words(*mixing.mix_sources(spark, load(spark, folder, "documents")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = load(spark, folder, "documents")
    model = language_id.train(documents.where(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify(texts, model).drop("text", "spans")


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and piece tokens of every document, and whether it exceeds a 4,096-token context."""
    return token_counts.count_tokens(load(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 32 leading components with unit variance, one row a component."""
    whitened = whitening.whiten(spark, load(spark, folder, "embeddings"), components=32)
    place = F.posexplode("whitened").alias("_place", "_value")
    return whitened.select("*", place).select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("_value").alias("whitened"),
        F.col("explained")[F.col("_place")].alias("explained"),
        "identity_error",
    )


URL_RULES = "values ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')"


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.sql(f"select * from {URL_RULES} as rules(rule, verdict)")
    return url_filters.judge_urls(spark, load(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
