"""Corpus jobs over a folder of tables: each takes a session and the folder.

``documents`` holds texts with their language and source, ``embeddings`` vectors
with a label. Model files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import (
    embedding_dedup,
    language,
    licenses,
    mixing,
    page_layouts,
    page_text,
    pieces,
    private_data,
    simhash,
    token_files,
    tokens,
    topk,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def model_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain on large ones, and shuffled."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and the text decoded from them."""
    model = pieces.load_model(model_path(PIECE_MODEL))
    encoded = pieces.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode_pieces(encoded, model)
    return decoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links to near-duplicates of its label, and whether it is kept."""
    return embedding_dedup.embedding_near_duplicates(_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, by a hash of their keys, never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out())
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.identify_language(docs.select("doc_id", "text", "held_out"), profiles).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, model_path(PIECE_MODEL)).drop("text")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds and where; places as kind:start:end."""
    found = private_data.find_private_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("private_spans")

    def places(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["rank"] < len(private_data.PATTERNS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in private_data.PATTERNS],
        F.sha2(places(base), 256).alias("base_sha256"),
        places(spans).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents name."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.notice_templates(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by products of scaled components."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    scaled = vectors.where(topk.usable("embedding")).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    )
    return topk.top_k(scaled, F.col("vec_id") % 50 == 0).select(F.col("query_id"), "rank", "vec_id", "score")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to binary files and sums up what they hold."""
    docs = _table(spark, data_dir, "documents")
    index = token_files.write_token_files(docs, model_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    return token_files.sequence_digests(index)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_main_text(_table(spark, data_dir, "pages"), page_layouts.general_labeller())
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
