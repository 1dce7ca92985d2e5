"""URL filters: allow and block rules, each found through one rare word of its own.

A rule is written ``host/path``, for example ``example.net/en/``. It fits its
host and all subdomains when the URL's path starts with the rule's; ``*`` stands
for any characters. Each rule is filed under the rarest word that every URL it
fits must hold. A URL looks up its own words, and only the rules found there run
their regular expressions, so a long list costs little more than a short one.
Everything is a DataFrame expression or join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.workspace import new_folder

RULE_SCHEMA = "rule string, verdict string"
# Words of a rule that are whole in every URL it fits: not at an open end, not beside a star.
_WHOLE_WORD = r"(?<![\w*])\w+(?![\w*]|$)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://`` or for null."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(parts(1), string.ascii_uppercase, string.ascii_lowercase), parts(2)


def _words(text: Column, pattern: str) -> Column:
    """Distinct words of a text and the empty word, under which rules without a whole word are filed."""
    return F.array_union(F.regexp_extract_all(text, F.lit(f"({pattern})")), F.array(F.lit("")))


def _expression(rule: Column) -> Column:
    """The regular expression that a rule stands for, over host and path joined."""
    quoted = F.regexp_replace(rule, r"([\\.\[\]{}()+?^$|])", r"\\$1")
    return F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.replace(quoted, F.lit("*"), F.lit(".*")))


def index_rules(spark: SparkSession, rules: DataFrame, urls: DataFrame) -> DataFrame:
    """``rules`` with their regular expression, filed under the whole word that fewest ``urls`` (site) hold.

    The index is as long as the list of rules. It is written to the shared folder,
    so Spark knows its size and copies it to the executors only if it is small.
    """
    worded = rules.where("rule is not null").distinct().withColumn("word", F.explode(_words(F.col("rule"), _WHOLE_WORD)))
    asked = worded.select("word").distinct()
    held = urls.select(F.explode(_words(F.col("site"), r"\w+")).alias("word")).join(asked, "word").groupBy("word").count()
    # Words that no URL holds come first; the empty word is the last resort.
    rarity = F.struct(F.col("word") == "", F.coalesce("count", F.lit(0)), "word")
    filed = worded.join(held, "word", "left").groupBy("rule", "verdict").agg(F.min(rarity)["word"].alias("word"))
    folder = new_folder(spark, "url-rules")
    filed.withColumn("expression", _expression(F.col("rule"))).write.parquet(folder)
    return spark.read.parquet(folder)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (url, any other columns) with host, path, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``rule`` and ``verdict``. The longest fitting rule decides; of
    equally long ones the one that sorts last, and of one rule with two verdicts
    the greater, so ``block`` goes before ``allow``. Without a fitting rule,
    ``rule`` is null and the verdict is ``default``; so it is for a null or
    malformed URL. Null rules fit nothing. Repeated rows stay. Columns of
    ``pages`` named like a result column are replaced. An empty table gives an
    empty result.
    """
    host, path = host_and_path(F.col("url"))
    parts = F.struct(host.alias("host"), path.alias("path"))
    added = ("host", "path", "rule", "verdict")
    judged = pages.drop(*added).select("*", parts.alias("_parts")).select("*", "_parts.*").drop("_parts")
    sites = pages.select(F.concat(*host_and_path(F.col("url"))).alias("site"))
    index = index_rules(spark, rules, sites)
    # The verdict follows from the site alone, so sites that repeat are judged once.
    candidates = sites.distinct().select("site", F.explode(_words(F.col("site"), r"\w+")).alias("word")).join(index, "word")
    fits = candidates.where(F.expr("site rlike expression"))
    best = fits.groupBy("site").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("_best"))
    joined = judged.withColumn("_site", F.concat("host", "path")).join(best.withColumnRenamed("site", "_site"), "_site", "left")
    verdict = F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    return joined.select(*judged.columns, F.col("_best.rule").alias("rule"), verdict)
