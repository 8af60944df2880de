"""The corpus operators applied to the corpus tables.

Each function takes the session and the folder that holds the tables, and covers every
row and every whole text.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfeed.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    line_dedup,
    near_dedup,
    nearest,
    personal_data,
    phrases,
    pieces,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
)

PIECE_MODEL = "piece_bpe_32k.model"  # in the folder that TOKENIZER_DIR names
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, with the share of the item found."""
    return decontamination.contained_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place among eight equal shards, and its shard if there were nine."""
    return sharding.shard_documents(_table(spark, base_dir, "documents"), weights=[1.0] * 8)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to keep by their address: written rules first, then learnt templates."""
    return url_filter.judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across sites."""
    cleaned = line_dedup.strip_boilerplate(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def is_held_out(doc_id: Column) -> Column:
    """Marks the quarter of the documents whose labels the toxicity model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_weights(spark: SparkSession, base_dir: str) -> np.ndarray:
    """The toxicity model, fitted on three quarters of the labels."""
    labels = _table(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.train(labels.withColumn("label", F.col("toxic")), _table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, whether or not its label was held out."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_weights(spark, base_dir))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data every document holds, of which kind and where."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents"))
    basic = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(written(of(*basic)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cleaned = substring_dedup.remove_repeated_passages(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, by shingles of two words."""
    found = near_dedup.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=2)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return found.select("doc_id", "n_shingles", "component_id", kept)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is a multiple of 20."""
    return nearest.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_vocabulary() -> pieces.Vocabulary:
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids, with the next best ways to cut it, and whether decoding
    gives the text back."""
    encoded = pieces.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), piece_vocabulary())
    return encoded.drop("text")


def document_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: how it was cut, and digests of the
    example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(_table(spark, base_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restored_text(F.col("example"), F.col("form"))
    return examples.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 closest collocations of each language of the documents."""
    found = phrases.collocations(_table(spark, base_dir, "documents").select("text", "lang"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name theirs."""
    documents = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    network = language_id.train(documents.where(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), network)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score")
    )
