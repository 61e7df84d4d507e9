"""One query per corpus operator: reads its table under a folder and returns the full result.

The vocabulary file of the token queries lies in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm import (
    language_id,
    lattice_lm,
    license_scan,
    line_runs,
    minhash_forest,
    mixing,
    periodic_runs,
    piece_codec,
    projection_links,
    spelling_variants,
    toxicity,
    url_filter,
    winnowing,
)
from upkeep.sources.tables import read_table


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(parts: int) -> Column:
    """A fixed assignment of documents to ``parts`` folds by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    return minhash_forest.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and decoded text."""
    return piece_codec.encoding_digests(read_table(spark, tables_dir, "documents"), piece_model())


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of the counts."""
    return lattice_lm.document_likelihood(read_table(spark, tables_dir, "documents"), fold(7) == 2, piece_model())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of the labels to learn from."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold(3) != 1)
    scored = toxicity.toxicity(docs, labels)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify_language(docs, docs.where(fold(5) != 0))
    return found.select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("nearest_lang").alias("lang_pred"), F.col("similarity").alias("score"), "accepted"
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    return line_runs.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, with their likeness."""
    return winnowing.edited_fingerprints(read_table(spark, tables_dir, "documents"))


#: Margins of the documents and the power that tempers each one's present shares.
MIX_POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def mixing_margins() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.surface_topic()}


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document and their sampling probability under tempered source, language and topic shares."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), mixing_margins(), MIX_POWERS)
    return mixed.select("doc_id", "source", "lang", "mix_tokens", "mix_copy", "mix_probability", "mix_sampled", "mix_gaps")


URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host trust."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), url_filter.rule_table(spark, URL_RULES))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return projection_links.near_vectors(read_table(spark, tables_dir, "embeddings"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with the most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("share"), -r["start"], -r["period"], r.alias("run")))
    top = F.array_max(ranked)["run"]
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return found.select("*", top.alias("top"), listed.alias("listed")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )


def usual_spellings(docs: DataFrame) -> DataFrame:
    """The usual form of every longer word that occurs in the texts more than once."""
    found = spelling_variants.spelling_variants(spelling_variants.word_counts(docs))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    named, first = F.col("phrases.label"), F.col("phrases.first")
    labels = F.array_union(named, F.col("notices.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
        "notices",
    )
