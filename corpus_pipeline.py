"""The corpus pipeline: from raw documents to a training mix, one stage at a time.

Every stage takes the documents that the one before it kept.  Its result is written
to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import stored
from rollbook.llm.decontamination import find_benchmark_passages
from rollbook.llm.language import identify_language, models_from_documents
from rollbook.llm.mixing import mix_sources
from rollbook.llm.near_duplicates import near_duplicate_groups
from rollbook.llm.personal_data import find_personal_data, mask_spans
from rollbook.operators.relational import broadcast_if_small
from rollbook.sources.tables import read_table

# Documents whose best language is less likely than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
MAX_BROADCAST_ROWS = 1_000_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, labelled with it."""
    predicted = identify_language(docs, models_from_documents(docs))
    known = predicted.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once.

    Rows without an id are kept.
    """
    ids = near_duplicate_groups(docs).where("doc_id IS NOT NULL").groupBy("doc_id")
    ids = stored(ids.agg(F.min("component_id").alias("group"), F.count("*").alias("n")).where("group != doc_id OR n > 1"), "duplicate-ids")
    gone = broadcast_if_small(ids.select("doc_id"), MAX_BROADCAST_ROWS)
    repeated = broadcast_if_small(ids.where("group = doc_id").select("doc_id"), MAX_BROADCAST_ROWS)
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(gone, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("found.hits") == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = find_personal_data(docs)
    masked = found.withColumn("text", mask_spans(F.col("text"), F.col("personal_data")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the mix, with how often each is repeated and its source's target."""
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    mixed = mix_sources(keyed, key="__key").where("copies > 0").drop("source").dropDuplicates(["__key"])
    return keyed.join(mixed, "__key").drop("__key")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
