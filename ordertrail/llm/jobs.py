"""Jobs of ``(spark, tables_dir)`` that prepare the text tables in a folder for training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import compression_rules, decontamination, language_id, lsh_forest, mixing, ngram_join, phrase_mining, quality_net, repeated_text, url_filter
from ordertrail.llm.token_counts import count_tokens

URL_RULES = [
    url_filter.Rule("block", "net/"),
    url_filter.Rule("allow", "example.net/en/"),
    url_filter.Rule("block", "example.com/de/"),
    url_filter.Rule("allow", "org/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """Which of ``folds`` equal parts a document belongs to, by its identifier alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, to plan training length and cost."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies: each document's class of similar texts and its number of links."""
    return ngram_join.join_similar(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document from a network trained on labelled ones; a fifth is held out to measure it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = quality_net.score_texts(docs, quality_net.fit(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by the URL rules."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that the mix of sources takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document from profiles of labelled ones; a third is held out to measure them."""
    found = language_id.identify_languages(_table(spark, tables_dir, "documents"), _fold(3) != 1)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses if every passage that occurs twice goes."""
    return repeated_text.removal_figures(_table(spark, tables_dir, "documents"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of benchmark items, which would spoil an evaluation."""
    return decontamination.find_copies(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the basic counts and the compression bands."""
    return compression_rules.judge_texts(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep so that one of each group of near copies stays."""
    return lsh_forest.near_duplicates(_table(spark, tables_dir, "documents"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_mining.mine_phrases(_table(spark, tables_dir, "documents"))
