"""From raw documents to token ids of a clean, mixed training corpus.

Each stage is a function of ``(spark, docs, sf_dir)`` that returns the documents it keeps,
with their columns; the last returns token ids. ``run`` stores the result of every stage
in shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import jaccard, language, mixing, pieces, quality
from lectern.llm.store import keep, read_in_small_batches, small

LEAST_LANGUAGE_SCORE = 0.25
JUDGED_CHARS = 200  # shorter texts are too short to tell that they are in no known language
COPY_WORDS = 5  # words of a shingle
COPY_SIMILARITY = (80, 100)  # documents whose shingles agree this far are near copies


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` except those whose ``doc_id`` is in ``rejected``."""
    return docs.join(small(keep(rejected.select("doc_id"), "rejected")), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and longer texts in no learned language; fill missing ``lang``."""
    read_in_small_batches(spark)
    profiles = language.learn_profiles(docs)
    found = language.identify(docs.withColumnsRenamed({"score": "_score"}), profiles)
    unlike_any = (F.col("score") < LEAST_LANGUAGE_SCORE) & (F.length("text") >= JUDGED_CHARS)
    return (found.filter((F.col("lang_pred") != language.UNDETERMINED) & ~unlike_any)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score")
            .withColumnsRenamed({"_score": "score"}).select(docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that importance resampling towards well-rated documents leaves out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, quality.select_documents(docs, labels).filter(~F.col("keep")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = jaccard.similar_groups(docs, words=COPY_WORDS, similarity=COPY_SIMILARITY)
    return _without(docs, groups.filter("doc_id != component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents repeat, or are left out."""
    copies = (mixing.mix(docs).filter("taken > 0")
              .select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("_copies")).distinct())
    return (docs.join(small(keep(copies, "copies")), "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``ids`` and ``n_tokens`` of every document."""
    coded = pieces.encode(docs, pieces.read_model(pieces.default_model()))
    return coded.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near-duplicate join", one_of_each_group),
    ("source mixing", mixed_sources),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
