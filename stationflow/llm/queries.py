"""Ready-made jobs over a data folder, one per operator, with their production settings.

Each takes (spark, data_dir) and reads whole tables.  Where a result is meant for
comparison, texts and spans are reduced to sizes and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    alignment, decontaminate, html_text, jaccard, merkle, nearest, packing, personal_data, pseudo_likelihood, secret_scan, toxicity,
    url_rules, warc,
)
from stationflow.llm.tables import stored
from stationflow.session import new_run_dir
from stationflow.sources.tables import read_table

# Labelled documents of either kind that the toxic word tagger learns from, at most.
TOXICITY_SAMPLE = 1000

SITE_RULES = (
    url_rules.site_rule("com/", "allow"),
    url_rules.site_rule("example.com/en/", "block"),
    url_rules.site_rule("www.example.com/en/", "allow"),
    url_rules.site_rule("net/es/", "block"),
    url_rules.site_rule("net/fr/", "block"),
)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Tagger:
    """The word tagger, learned from a bounded sample of labels outside the held-out fifth."""
    return toxicity.train(*toxicity.labelled_sample(docs, labels.where(~held_out()), TOXICITY_SAMPLE))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 from a score of 0.5."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by 85 % similar sets of four-word shingles."""
    return jaccard.link_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a masked word model trained on the whole corpus."""
    return pseudo_likelihood.score_texts(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that hold benchmark questions, also with other numbers, names and units."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by site first, else by words of its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES + url_rules.DEFAULT_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text."""
    found = html_text.extract_main_text(read_table(spark, data_dir, "pages"), html_text.layout_model())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest other vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and report what they hold."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_payloads(spark, path)


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level tokenizer's definition, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens; each piece with its length and checksum in place of its ids."""
    return packing.pack_documents(docs, tokenizer_json()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    basic = [rule.kind for rule in secret_scan.BASE_RULES]
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(secret_scan.spans_text(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of the documents by language, with a drill: a seventh of the rows is tampered with and must not verify.

    Tampering adds 1 to n_chars, so rows without n_chars stay as they are.
    """
    docs = read_table(spark, data_dir, "documents")
    leaf = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    drilled = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select(F.col("lang").alias("group_name"), F.col("doc_id").alias("row_id"), leaf(F.col("n_chars")).alias("leaf"),
                       F.when(drilled, leaf(F.col("n_chars").cast("long") + 1)).alias("tampered"))
    versions = merkle.copied_nodes(F.coalesce("tampered", "leaf"), F.col("steps"))
    return merkle.build_manifest(rows).select(
        F.col("row_id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(merkle.proof(F.col("steps")), 256).alias("proof_sha256"),
        F.element_at(versions, -1).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts by kind, all spans, and a digest of the exact kinds' spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, personal_data.BASE_KINDS), F.sha2(secret_scan.spans_text(exact), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def piece_model(folder: str | None = None) -> bytes:
    """The piece tokenizer's model, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every document's byte-level tokens with its piece tokens and rate the links by the whole corpus."""
    definition, model = tokenizer_json(), piece_model()
    aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"), definition, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = stored(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned-documents")
    return alignment.score_links(kept, alignment.vocabulary_size(model)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
