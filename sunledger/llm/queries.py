"""The operators applied to whole tables, each with production settings.

Every function takes a session and the folder that holds the tables, and
returns digests that let a reader check the result without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import byte_pairs, chosen_path, fingerprints, language_model, line_dedup, mixing, packing, quality_classifier, quality_rules, repeated_passages, sharding, whitening
from sunledger.session import shared_dir

GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int = 5) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of copies with another second half, and the earliest document each is like."""
    shared_dir(spark)
    compared = fingerprints.compare_with_edits(_table(spark, folder, "documents")).checkpoint()
    near = fingerprints.near_duplicates(compared).select("doc_id", "near_id")
    return compared.join(near, "doc_id", "left")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences."""
    return packing.pack(_table(spark, folder, "documents"), packing.default_ranks())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw fold 0."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weights = quality_classifier.train(docs, _table(spark, folder, "labels").where(_fold() != 0))
    scored = quality_classifier.score(docs, weights)
    return scored.select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents and the text they decode to, as digests."""
    ranks = packing.default_ranks()
    ids = byte_pairs.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by models that never saw fold 1."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score(docs, language_model.train(docs.where(_fold() != 1)))
    return scored.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return chosen_path.join(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines cut that match an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are cut."""
    return repeated_passages.summarise(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding, one row each."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 3, 1 and 2 in turn."""
    return mixing.taken_words(_table(spark, folder, "documents"), (3, 1, 2))
