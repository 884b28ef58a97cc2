"""From raw documents to encoded training text.

Documents in no known language go, one of each group of near-duplicates stays,
personal data is taken out, sources are mixed to their target weights, and the
result is encoded. Each stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import language, mixing, pieces, private_data, queries, simhash
from tripstar.llm.common import stage


# A document is in no known language if its score lies this many standard deviations
# below the mean of the labelled ones, which practically none of them does.
MAX_DEVIATIONS = 6


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents about as near to a language's profile as the labelled ones are."""
    profiles = language.learn_profiles(docs.where(~queries.held_out()))
    scored = language.identify_language(docs, profiles, predicted="_predicted", score="_score")
    scored = stage(scored.where(F.col("_predicted") != language.UNDETERMINED), "corpus-language-scores")
    labelled = scored.where(F.col("lang").isin(profiles.languages))
    mean, deviation = labelled.agg(F.avg("_score"), F.stddev_pop("_score")).first()
    least = 0.0 if mean is None else mean - MAX_DEVIATIONS * deviation - 1e-9
    return scored.where((F.col("_score") > 0) & (F.col("_score") >= least)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie close together."""
    return simhash.drop_near_duplicates(docs)


def remove_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without personal data and what gives it away."""
    clean = private_data.remove_private_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's piece ids, ready for training."""
    encoded = pieces.encode_texts(docs, pieces.load_model(queries.model_path(queries.PIECE_MODEL)))
    return encoded.select("doc_id", "source", "lang", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", remove_private_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"corpus-{name}")
    return docs
