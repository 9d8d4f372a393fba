"""Prepares the documents for training in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the session, what the stage before
it kept, and the folder of input tables. ``run`` applies them to the table
``documents``, writing and reading back what each stage keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import mixing, ngram_join, piece_encoding, queries, substring_dedup, toxicity
from lapsewatch.llm.frames import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scored = toxicity.score_toxicity(docs, queries.learned_toxicity(spark, sf_dir))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of nearly equal ones."""
    return ngram_join.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; none that lose all their words."""
    cut = substring_dedup.remove_repeated_passages(docs)
    kept = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the training mix takes: a row for each time it reaches a document."""
    mixed = mixing.mix_sources(docs).where("taken > 0").withColumn("part", F.explode("parts"))
    words = mixing.words_between("text", F.col("part.from"), F.col("part.to"), F.col("size"))
    return (mixed.withColumn("text", words)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text with their source bytes, and the text decoded from them."""
    return piece_encoding.encode_pieces(docs, queries.tokenizer_model(), decoded=True).drop("text")


STAGES = [("toxicity", drop_toxic),
          ("near duplicates", keep_one_of_each_group),
          ("repeated passages", cut_repeated_passages),
          ("source mix", mix),
          ("pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
