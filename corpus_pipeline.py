"""From a raw collection of documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
it keeps. Between stages they are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import decontamination, language_id, mixing, ngram_join, repeated_text
from ordertrail.llm.work_tables import noted_tables, remove_tables, stored

# A passage that repeats across documents is cut if it has more than 50 words, which take 250 bytes or more.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def _named(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with its ``text`` and a ``name`` that only rows of equal identifier and text share.

    Identifiers alone don't tell documents apart, as they can be null or
    repeated. Names sort by identifier, nulls last.
    """
    parts = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("none")), F.hex(F.xxhash64("text")), F.hex(F.xxhash64(F.lit(1), "text"))
    return docs.select(F.struct("*").alias("row"), "text", F.concat_ws("-", *parts).alias("name"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter and those that share no n-gram with any language.

    If no document has a language to learn from, every text with a letter stays.
    """
    profiles = language_id.fit_profiles(docs)
    if not profiles.languages:
        return docs.where(language_id.has_letter(F.col("text")))
    return docs.where(language_id.language_of(profiles)(F.col("text"))["score"] > 0)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts, that with the lowest identifier; of repeated rows one stays."""
    named = _named(docs)
    classes = ngram_join.join_similar(named, id_col="name")
    others = classes.where("n_links > 0 and name <> class_id").select("name").distinct()
    return named.select("name", "row").dropDuplicates(["name"]).join(others, "name", "left_anti").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur twice; documents of which no word is left go, null texts among them.

    A column ``n_chars``, if there is one, then tells the new length. A table without rows stays so.
    """
    cut = repeated_text.remove_repeats(docs, min_words=PASSAGE_WORDS, length=PASSAGE_BYTES).where(F.col("text").rlike(mixing.WORD))
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that have a copy of a benchmark item. Null and empty texts have none; without items every document stays."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    named = _named(docs)
    found = decontamination.find_copies(named, items, id_col="name").select("name").distinct()
    return named.join(found, "name", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target weight asks for.

    Texts without words, null ones included, are never taken. Documents without a source form one of their own.
    """
    return mixing.mixed_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("ngram_join", one_of_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_copies", without_benchmark_copies),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; an empty table gives an empty mix.

    What a stage reads and what it has stored on its way is deleted as soon as its result is written.
    """
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), []
    for name, stage in STAGES:
        with noted_tables() as paths:
            docs = stored(stage(spark, docs, tables_dir), name)
        remove_tables(spark, before + paths[:-1])
        before = paths[-1:]
    return docs
