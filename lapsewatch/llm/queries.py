"""The corpus operators with production parameters, each over a whole table.

Every function takes a session and the folder of input tables and returns
one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import (language_id, line_frequency, mixing, nearest_vectors, ngram_join, periodic_runs,
                            piece_encoding, substring_dedup, toxicity, url_rules, whitening)
from lapsewatch.llm.frames import SPACE

SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]
SPAM_WORDS = [["spam", "farm"], ["cheap", "pills"], ["casino"], ["free", "money"], ["xxx"]]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document serves to measure models, which then must not learn from it."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    judged = line_frequency.judge_documents(_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", *line_frequency.MEASURES, "boilerplate_words", "base_failed", "kept")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used: by the site rule that fits best, else by words of spam hosts."""
    sites = [site for site, _ in SITE_RULES]
    rules = [*(url_rules.site_rule(*r) for r in SITE_RULES),
             *(url_rules.word_rule("-".join(w), w) for w in SPAM_WORDS)]
    judged = url_rules.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("rule").isin(sites), F.col("rule")).alias("rule"),
                         "verdict", F.col("rule").alias("decided_by"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    known = language_id.learn_dictionaries(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    found = language_id.identify_language(docs.drop("lang"), known)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"), F.col("language_sure").alias("sure"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    mixed = mixing.mix_sources(_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of nearly equal documents that every document belongs to."""
    found = ngram_join.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of every document's pieces, and digests of them, of their source spans and of the text decoded from them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = piece_encoding.encode_pieces(docs, tokenizer_model(), decoded=True)
    spans = F.concat_ws(";", F.array_join("begins", ","), F.array_join("ends", ","))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), F.sha2(spans, 256).alias("spans_sha256"))


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier ones."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def learned_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """The classifier learned from labelled documents that are not held out."""
    docs = _table(spark, sf_dir, "documents").where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    return toxicity.fit_toxicity(docs, _table(spark, sf_dir, "labels"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scored = toxicity.score_toxicity(_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                     learned_toxicity(spark, sf_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on each of the four components of greatest variance."""
    rows = whitening.whiten_vectors(_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "v")
    return (rows.select("vec_id", "n", "deviation", "identity_error", each)
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "v.whitened", "v.explained",
                    "identity_error"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = _table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.nearest_vectors(rows.where("vec_id % 50 = 0"), rows, 5)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Number and digest of every document's runs, its longest run, and a digest of the text without repetitions."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"], r["period"])))
    line = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"),
                                                  F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start"),
                    (-F.col("longest.minus")).alias("length"), F.col("longest.period"),
                    F.floor(-F.col("longest.minus") * 1000 / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
