"""From raw documents to packed training sequences.

Documents in no known language go, passages that an earlier document has are
deleted, one document of each group of near duplicates stays, sources are mixed
by weight, and the mix is packed into token sequences.  Every stage is written as
Parquet before the next one starts, so a lost executor costs a reread.
"""

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm import language, line_dedup, mixing, near_duplicates, packing
from haze.llm.text import has_word
from haze.plans.tables import table
from haze.session import materialize, settings

#: A language is rejected below this mean probability.
LEAST_LANGUAGE_SCORE = 0.35
#: Most text in an Arrow batch.  A task holds several of them, in the JVM and in its Python worker.
ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_USED = ("doc_id", "text", "lang", "source")


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with columns that no stage reads under names that no stage uses."""
    return docs.toDF(*[c if c in _USED else f"__other_{i}" for i, c in enumerate(docs.columns)])


def _like(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names."""
    return result.select(*_plain(docs).columns).toDF(*docs.columns)


def _with_small_batches(stage):
    """``stage`` with smaller Arrow batches.

    They stay small after it, since a stage's result is only computed when it is written.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in ARROW_BATCHES.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in."""
    plain = _plain(docs)
    found = language.predict_language(plain, language.learn_languages(plain.where(~language.held_out())))
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _like(known.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


@_with_small_batches
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    found = line_dedup.delete_repeated_blocks(_plain(docs))
    return _like(found.where((F.col("removed_words") == 0) | has_word(F.col("text"))), docs)


@_with_small_batches
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    extra = near_duplicates.near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return _like(_plain(docs).join(extra, "doc_id", "left_anti"), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix by source weights, a document as often as the mix takes it."""
    mixed = mixing.mix_sources(_plain(docs)).where("copies > 0")
    return _like(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


@_with_small_batches
def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their place in token sequences of length 1024."""
    return packing.pack_sequences(packing.cut_pieces(docs))


STAGES = [
    ("language", known_languages),
    ("line_dedup", without_repeated_passages),
    ("near_dedup", without_near_duplicates),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    with settings(spark, ARROW_BATCHES):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
