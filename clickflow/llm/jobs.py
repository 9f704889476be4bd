"""The corpus operators applied to stored tables.

Each job is a function of (session, folder with the tables) that returns the
operator's result for every row of its table.  Texts come back as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.importance import importance_sample
from clickflow.llm.language_id import identified_languages
from clickflow.llm.middle import fill_in_middle, restored_text
from clickflow.llm.mixing import fair_queue_mix
from clickflow.llm.near_dedup import near_duplicates
from clickflow.llm.page_text import extracted_pages
from clickflow.llm.pieces import encoding_digests
from clickflow.llm.quality_rules import quality_verdicts
from clickflow.llm.substring_dedup import without_repeats
from clickflow.llm.suffix_dedup import without_earlier_strings
from clickflow.llm.vector_graph import nearest_vectors
from clickflow.llm.weak_labels import text_quality
from clickflow.sources.tables import read_table


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    return without_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_table(spark, base, "documents"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has."""
    return without_earlier_strings(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    return identified_languages(read_table(spark, base, "documents"))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return extracted_pages(read_table(spark, base, "pages"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned without labels."""
    return text_quality(read_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    return fair_queue_mix(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0).select(
        "query_id", "rank", "vec_id", "score")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document by pairs of words; the first of each group is kept."""
    return near_duplicates(read_table(spark, base, "documents"), size=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def piece_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return encoding_digests(read_table(spark, base, "documents"))


def fill_in_middle_digests(spark: SparkSession, base: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for fill-in-the-middle training, and of the text restored from it."""
    moved = fill_in_middle(read_table(spark, base, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """Importance weights of every document towards the benchmark's texts, and the rank of those drawn."""
    return importance_sample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
