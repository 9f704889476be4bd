"""From raw documents to token ids: the stages that prepare a training corpus.

``STAGES`` lists the stages in order.  Each is a function of (session, documents,
folder with the tables) and works on what the stage before it kept.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.language_id import with_known_language
from clickflow.llm.mixing import mixed_documents
from clickflow.llm.near_dedup import near_duplicates
from clickflow.llm.pieces import encode_text
from clickflow.llm.suffix_dedup import whole_characters, without_earlier_strings
from clickflow.session import numbered_rows, run_dir
from clickflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents in no language that the corpus teaches."""
    return with_known_language(docs)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id; one without id only if none has any."""
    rows = numbered_rows(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def without_copied_strings(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts strings out of texts that an earlier document has, and counts characters again."""
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = without_earlier_strings(docs, carried=rest).select("row.*", whole_characters(F.col("text")).alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Takes documents so that each source has its target share of words; a document may be taken more than once."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id, source, n_tokens, ids`` of every document."""
    return docs.select("doc_id", "source", encode_text(docs["text"]).alias("ids")).select(
        "doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", first_of_near_duplicates),
    ("copied string removal", without_copied_strings),
    ("source mixing", weighted_mix),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents`` in ``base``, each stored in the shared folder before the next one reads it."""
    docs, folder = read_table(spark, base, "documents"), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
