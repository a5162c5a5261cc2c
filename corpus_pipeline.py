"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns packed pieces. Between
stages the documents are stored as Parquet, so a lost executor costs at most
part of one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import chosen_path, line_dedup, packing, quality_classifier, repeated_passages
from sunledger.llm.queries import GOOD
from sunledger.session import shared_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """docs with n_chars, if they have it, as the length of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, does not reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    weights = quality_classifier.train(docs, labels)
    return quality_classifier.score(docs, weights, "quality_score").where(F.col("quality_score") >= GOOD).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that match an earlier one."""
    return _recounted(line_dedup.drop_repeated_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return chosen_path.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that occur earlier."""
    return _recounted(repeated_passages.drop_repeated_passages(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of one length."""
    return packing.pack(docs, packing.default_ranks())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of all documents in the folder's table that pass every stage."""
    store = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
