"""Runnable jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    exact_dedup,
    id_files,
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    repetition,
    source_divergence,
    spot_signatures,
    toxicity,
    vector_clusters,
)
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.repeated_passages import repeated_passages, same_row
from vitrine.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, stored
from vitrine.llm.tokens import vocabulary_path
from vitrine.session import scratch_path
from vitrine.tables import read_table


GOOD_FROM = 0.7
TOXIC_FROM = 0.7


def fold_of(folds: int) -> Column:
    """Fixed fold of a document, by the crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_labels(spark: SparkSession, tables_dir: str, column: str, held_out: Column) -> DataFrame:
    """doc_id and one label of the labelled documents that are not held out."""
    return read_table(spark, tables_dir, LABELS).filter(~held_out).select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is never learned from."""
    held_out = fold_of(4) == 2
    statistics = stored(quality_classifier.text_statistics(read_table(spark, tables_dir, DOCUMENTS)), "statistics")
    model = quality_classifier.fit_quality(
        statistics, training_labels(spark, tables_dir, "quality", held_out))
    return (quality_classifier.score_statistics(statistics, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every document; a third of the labels is never learned from."""
    held_out = fold_of(3) == 1
    docs = read_table(spark, tables_dir, DOCUMENTS)
    model = toxicity.fit_toxicity(docs, training_labels(spark, tables_dir, "toxic", held_out))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its sequence, by digest instead of ids."""
    return packing.pack_documents(read_table(spark, tables_dir, DOCUMENTS), vocabulary_path(),
                                  with_ids=False).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes from every document, in order of first use."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, DOCUMENTS))
    return (mixed.select("doc.doc_id", "size", "source_size", "target", "taken",
                         F.get("uses", F.lit(0))["position"].alias("first_position"))
            .orderBy("first_position", "doc_id"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return (repetition.judge_repetition(read_table(spark, tables_dir, DOCUMENTS))
            .withColumn("n_spans", F.size("spans")).drop("spans"))


def id_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as id files, read them back and digest what was read."""
    return id_files.digests(id_files.round_trip(
        read_table(spark, tables_dir, DOCUMENTS), vocabulary_path(), scratch_path(spark, "id-files")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next document."""
    found = spot_signatures.compare_with_next(read_table(spark, tables_dir, DOCUMENTS))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.as_text(F.col("signatures")).alias("fingerprint"),
        spot_signatures.as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spot_signatures.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, DOCUMENTS))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, DOCUMENTS))


def source_divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language."""
    return source_divergence.audit_sources(read_table(spark, tables_dir, DOCUMENTS))


def vector_cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with totals and a digest of its centroid."""
    assigned, centroids = vector_clusters.cluster_vectors(read_table(spark, tables_dir, EMBEDDINGS))
    digests = spark.createDataFrame(
        [(number, sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for number, centroid in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row a cluster.
    totals = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia"))).join(digests, "cluster")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cut_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and runs cut from every document as repeated passages, and a digest of what stays."""
    return passage_report(read_table(spark, tables_dir, DOCUMENTS))


def passage_report(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs``, as :func:`cut_passages` gives them."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_sha256"))
    # Equal rows are cut alike, so one result serves all of them.
    cut = (repeated_passages(docs).select("doc_id", "text_hash", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
           .dropDuplicates(["doc_id", "text_hash"]))
    none = F.lit(0).cast("long")
    return whole.alias("whole").join(cut.alias("cut"), same_row("whole", "cut"), "left").select(
        "whole.doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
