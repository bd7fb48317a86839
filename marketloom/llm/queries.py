"""The corpus jobs over a folder that holds ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import languages, leaks, pieces, ranked_search, repeats, repetition, token_blocks
from marketloom.llm import near_duplicates as duplicates
from marketloom.llm.tokenizing import vocabulary_path
from marketloom.session import work_path
from marketloom.tables import read

END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def token_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as packed blocks and return each document's place and checksum from them."""
    path = work_path(spark, "tokens")
    token_blocks.write_token_table(read(spark, sf_dir, "documents"), path, vocabulary_path(), END_ID)
    return token_blocks.document_checksums(spark, path)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with exchanged numbers and names too."""
    return leaks.find_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document from its text, its declared language and its source."""
    return languages_of(read(spark, sf_dir, "documents"))


def languages_of(docs: DataFrame) -> DataFrame:
    """Languages of rows like those of ``documents``, the model being fitted on the same rows."""
    rows = docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    labelled = docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("language"))
    return languages.identify(rows, labelled).withColumnRenamed("key", "doc_id")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page from its text, the markup's declaration, and its host."""
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    rows = read(spark, sf_dir, "pages").select(
        F.col("page_id").alias("key"),
        body.alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([A-Za-z-]+)", 1).alias("declared"),
        languages.host_of(F.col("url")).alias("host"),
    )
    labelled = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("language"))
    return languages.identify(rows, labelled).withColumnRenamed("key", "page_id")


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and the repetition rules' verdict for every document."""
    return repetition.repetition_rules(read(spark, sf_dir, "documents"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, decoded again as a check."""
    return pieces.encode_pieces(read(spark, sf_dir, "documents"), vocabulary_path(PIECE_MODEL))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return duplicates.near_duplicates(read(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is a passage of 400 bytes or more that occurs elsewhere, and what remains."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read(spark, sf_dir, "documents")
    index = ranked_search.write_index(docs, work_path(spark, "signatures"))
    return ranked_search.search(docs, read(spark, sf_dir, "benchmark"), index)
