"""From raw documents to token ids: the corpus jobs in the order a training set needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.leaks import find_leaks
from marketloom.llm.near_duplicates import near_duplicates
from marketloom.llm.pieces import encode_pieces
from marketloom.llm.queries import PIECE_MODEL, languages_of
from marketloom.llm.repeats import remove_repeats
from marketloom.llm.tokenizing import vocabulary_path
from marketloom.session import work_path
from marketloom.tables import read


# A passage of more words than this that occurs elsewhere too is cut out.
REPEATED_WORDS = 50


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents whose language is certain enough."""
    accepted = languages_of(docs).where("accepted").select("doc_id").distinct()
    return docs.join(accepted, "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that nearly equal each other, the one with the smallest doc_id."""
    first = near_duplicates(docs).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur elsewhere too."""
    cut = remove_repeats(docs, REPEATED_WORDS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that hold no benchmark item."""
    leaks = find_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    return encode_pieces(docs, vocabulary_path(PIECE_MODEL))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
