"""Quality of a text by how well dictionaries of good and of bad texts compress it.

A zstandard dictionary is built from texts of each label.  A text is compressed with
both, in blocks, so that a long one is measured throughout.  The difference of both
sizes, divided by the larger one, and the share of the text that remains are
turned into a score by logistic regression on texts that are in neither dictionary.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.llm.batches import text_slices

#: The training sample: so many texts of each label, so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 600, 2048
DICTIONARY_BYTES, BLOCK_BYTES, LEVEL = 112_640, 4096, 3


class Classifier(NamedTuple):
    """Dictionaries of bad and good texts, and the weights of the two measures and a constant."""

    bad: bytes
    good: bytes
    weights: np.ndarray


def training_sample(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, most: int) -> list:
    """At most ``most`` texts of each label, chosen by a hash of the id: ``label``, ``text`` (an excerpt).

    Only ids are compared for the choice; the join then meets at most twice ``most`` of them.
    """
    order = F.xxhash64(F.col(id_col)).alias("__order")
    named = labels.select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label"), order).where(F.col("__id").isNotNull())
    chosen = [named.where(F.col("__label") == x).distinct().orderBy("__order", "__id").limit(most) for x in (0, 1)]
    texts = documents.where(F.length(text_col) > 0).join(F.broadcast(chosen[0].union(chosen[1])), F.col(id_col) == F.col("__id"))
    excess = F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1
    excerpt = F.substring(F.col(text_col), F.pmod(F.col("__order"), excess).cast("int") + 1, F.lit(SAMPLE_CHARS))
    return texts.select(F.col("__label").alias("label"), "__order", excerpt.alias("text")).orderBy("__order", "label", "text").limit(2 * most).collect()


def build_dictionary(texts: list[str]) -> bytes:
    """What ``texts`` have in common; the texts themselves where they are too few for that."""
    raw = [t.encode() for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, raw).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(raw)[:DICTIONARY_BYTES] or b" " * 8


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def measure_texts(texts: list[str], bad: bytes, good: bytes) -> np.ndarray:
    """For each whole text: the size difference between both dictionaries, the share that remains, and 1."""
    with_bad, with_good, rows = _compressor(bad), _compressor(good), []
    for text in texts:
        raw = text.encode()
        blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)] or [b""]
        b, g = (sum(len(c.compress(block)) for block in blocks) for c in (with_bad, with_good))
        rows.append(((b - g) / max(b, g), g / (len(raw) + 1), 1.0))
    return np.array(rows).reshape(-1, 3)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_weights(measures: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, both labels weighing the same."""
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights, small = np.zeros(measures.shape[1]), 1e-6
    for _ in range(steps):
        p = _sigmoid(measures @ weights)
        slope = measures.T @ (share * (labels - p)) - small * weights
        curve = (measures.T * (share * p * (1 - p))) @ measures + small * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def learn_quality(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", most: int = SAMPLE_TEXTS
) -> Classifier | None:
    """A classifier for labels 1 (good) and 0 (bad), from at most ``most`` texts of each.

    Half of them make the dictionaries, the other half sets the weights.  Returns
    None where a label has fewer than two texts.
    """
    sample = training_sample(documents, labels, label_col, id_col, text_col, most)
    by_label = [[r["text"] for r in sample if r["label"] == x] for x in (0, 1)]
    if min(map(len, by_label)) < 2:
        return None
    bad, good = (build_dictionary(texts[::2]) for texts in by_label)
    rest = [texts[1::2] for texts in by_label]
    known = np.repeat([0.0, 1.0], [len(r) for r in rest])
    return Classifier(bad, good, fit_weights(measure_texts(rest[0] + rest[1], bad, good), known))


def score_quality(documents: DataFrame, classifier: Classifier | None, text_col: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, higher where the text is likelier good, and ``predicted``.

    A null text counts as an empty one.  Without a classifier every score is 0.5.
    ``predicted`` is 1 from 0.5 on.  Columns of these names are replaced.
    """
    documents = documents.drop("score", "predicted")
    scored = documents.withColumn("score", F.lit(0.5))
    if classifier is not None:
        scored = documents.mapInArrow(lambda batches: _scores(batches, classifier, text_col), scored.schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _scores(batches: Iterator[pa.RecordBatch], classifier: Classifier, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text_col):
        texts = [t.as_py() or "" for t in batch[text_col]]
        score = _sigmoid(measure_texts(texts, classifier.bad, classifier.good) @ classifier.weights)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of ids that training leaves out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
