"""From raw documents to encoded training text, stage by stage.

Each stage takes the documents that the stage before it kept and returns the
same columns; the last returns the encoded documents.  Between stages the
documents are written as Parquet to the shared folder and read again, so a lost
executor never sets a run back beyond its current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm import line_runs, minhash_forest, mixing, piece_codec, toxicity
from upkeep.llm.queries import MIX_POWERS, mixing_margins, piece_model
from upkeep.sources.scratch import Scratch
from upkeep.sources.tables import read_table

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_SCORE``; the labelled ones teach the model."""
    scored = toxicity.toxicity(docs, read_table(spark, tables_dir, "labels"), keep=tuple(docs.columns))
    return scored.where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those of which no word is left go."""
    cleaned = line_runs.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group; a document without doc_id is in no group."""
    groups = minhash_forest.near_duplicates(docs)
    return docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample of as many tokens with tempered source, language and topic shares; documents of rare groups can repeat."""
    return mixing.mix(docs, mixing_margins(), MIX_POWERS).where("mix_sampled").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, lang, source``, the piece ``ids`` and the text ``decoded`` from them.

    The ids are stored before they are decoded: a task that did both would hold two
    Python workers, each with a vocabulary of its own, and they stay for later stages.
    """
    model = piece_model()
    encoded = piece_codec.encode(docs, model, keep=("doc_id", "lang", "source"))
    return piece_codec.decode(Scratch(spark, "encoding").save(encoded, "ids"), model)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
