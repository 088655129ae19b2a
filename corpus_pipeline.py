"""A training corpus from raw documents, in stages that each work on what the one before kept.

Every stage takes (spark, docs, data_dir); ``docs`` has the columns of the
documents table.  All but the last return those columns again.  Each result is
written before the next stage reads it, so a lost executor costs one stage's
tasks and no more.

Documents with a null or empty text, or without an id, pass every stage; repeated
rows are judged alike and stay or go together.  Texts of any length are read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontaminate, jaccard, packing, secret_scan, toxicity
from stationflow.llm.queries import fit_toxicity, tokenizer_json
from stationflow.llm.tables import free_name, stored
from stationflow.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``dropped``; those without an id stay."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the word tagger finds toxic."""
    tagger = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, toxicity.score_documents(docs, tagger).where("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of documents with 80 % similar sets of five-word shingles.

    Documents without words have no copies and all stay.
    """
    return _without(docs, jaccard.link_documents(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return _without(docs, decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    secrets = free_name(docs, "secrets")
    found = secret_scan.find_secrets(docs, into=secrets)
    text = secret_scan.masked(F.col("text"), F.col(secrets))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size(secrets) > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns(changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences: one row per piece of a document, with its token ids."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
