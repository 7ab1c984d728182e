"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on all rows of
``docs`` and returns a DataFrame; ``run`` writes every stage's result to the
shared folder and hands it to the next one. All but the last keep the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import jobs, line_dedup, mixing, packing, quality_classifier
from vitrine.llm.columns import WORD
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.tables import DOCUMENTS, LABELS, stored
from vitrine.llm.tokens import vocabulary_path
from vitrine.tables import read_table


def with_length(docs: DataFrame) -> DataFrame:
    """Set n_chars, where there is one, to the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, LABELS).select("doc_id", F.col("quality").alias("label"))
    labelled = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    model = quality_classifier.fit_quality(stored(quality_classifier.text_statistics(labelled), "statistics"), labels)
    return quality_classifier.keep_good(docs, model, jobs.GOOD_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which no word is left."""
    cleaned = line_dedup.without_repeated_lines(docs)
    return with_length(cleaned.filter((F.col("n_removed") == 0) | F.col("doc.text").rlike(WORD)).select("doc.*"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest doc_id.

    Rows are numbered for this, so those that share or lack a doc_id count one by one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", order.alias("order")), "row")
            .groupBy("component_id").agg(F.min("order").alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words, in training order; documents may come repeatedly."""
    return with_length(mixing.mixed_documents(docs, docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in sequences of up to 1024."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
