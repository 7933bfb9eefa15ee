"""The operators applied to the tables ``documents`` and ``embeddings`` of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm import (
    fill_in_middle,
    language,
    licenses,
    line_dedup,
    merkle,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    quality_classifier,
    sharding,
    vector_search,
)
from haze.llm.text import word_count
from haze.plans.tables import table
from haze.session import materialize

SHARDS, NEIGHBORS = 24, 10


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the plain kinds, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = personal_data.KINDS[:4]
    counts = [personal_data.count_spans(F.col("pii"), kind).alias(f"n_{kind}") for kind in plain]
    digest = F.sha2(personal_data.describe_spans(F.col("pii"), plain), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.describe_spans(F.col("pii")).alias("spans"), F.size("pii").cast("long").alias("n_spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal bytes, alike in length and make-up."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    measures = {
        "log_bytes": F.log2(size + 1.0),
        "line_bytes": F.log2(size / (1 + F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))) + 1),
        "wide_share": size / (F.length(text) + 1),
    }
    rows = table(spark, data_dir, "documents").select("doc_id", (size + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *[v.alias(k) for k, v in measures.items()])
    placed = sharding.split_into_shards(rows, list(measures), "size", ["text_crc32", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and the one of each group to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from usual prose and a verdict for every document."""
    return quality.judge_quality(table(spark, data_dir, "documents").select("doc_id", "text", "lang")).drop("lang")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.delete_repeated_blocks(table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    sized = materialize(table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "documents")
    mixed = mixing.mix_sources(sized, size=F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, against all others."""
    vectors = vector_search.whole_vectors(table(spark, data_dir, "embeddings"), 1024)
    return vector_search.search(vectors, F.col("vec_id") % 100 == 0, NEIGHBORS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the ids."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    network = language.learn_languages(documents.where(~language.held_out()))
    return language.predict_language(documents.select("doc_id", language.held_out().alias("held_out"), "text"), network).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of token sequences of length 1024."""
    return packing.pack_sequences(packing.cut_pieces(table(spark, data_dir, "documents")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of the ids."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~quality_classifier.held_out())
    classifier = quality_classifier.learn_quality(documents, labels)
    rows = documents.select("doc_id", quality_classifier.held_out().alias("held_out"), "text")
    return quality_classifier.score_quality(rows, classifier).drop("text")


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-the-middle example made from every document."""
    stored = materialize(fill_in_middle.store_frames(table(spark, data_dir, "documents").select("doc_id", "text")), "frames")
    return fill_in_middle.digest_examples(fill_in_middle.fill_in_middle(stored))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree by language, and whether its proof still holds.

    One id in seven stands for a document whose length was changed afterwards.
    """
    documents = table(spark, data_dir, "documents")
    digest = lambda n_chars: merkle.digest_values(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = documents.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    proven = merkle.build_manifest(materialize(leaves, "leaves"), "lang", "doc_id", "leaf")
    folded = merkle.fold_proof(F.coalesce("changed", "leaf"), F.col("proof"))
    rows = proven.select("doc_id", "leaf", "subroot", "root", merkle.digest_proof(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
