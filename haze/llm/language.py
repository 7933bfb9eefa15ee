"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over a window of bytes; the largest response of
each filter within the window feeds a softmax over the languages.  Training and
prediction are plain numpy.  A text is cut into windows of fixed length, all of
them are scored, and their probabilities are averaged by length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.llm.batches import text_slices

WINDOW = 256
WIDTHS, FILTERS, EMBEDDED = (2, 3, 4), 16, 8
#: The training sample: so many texts of each language, so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 300, 1024
UNDETERMINED = "und"


class Network(NamedTuple):
    """Languages, byte embedding, filters for each width, and the last layer."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    out: np.ndarray
    out_shift: np.ndarray


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of several texts, padded with zeros, with their text and length."""
    size = np.diff(bounds)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    start = bounds[:-1][text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    length = np.minimum(WINDOW, bounds[1:][text] - start)
    at = start[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8), text, length


def _spread(embedded: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` embedded bytes as one row."""
    n, length, depth = embedded.shape
    view = np.lib.stride_tricks.as_strided(embedded, (n, length - width + 1, width * depth), embedded.strides)
    return view


def _features(net: Network, windows: np.ndarray, with_places: bool = False):
    embedded = np.ascontiguousarray(net.embedding[windows])
    pooled, places = [], []
    for width, weights, shift in zip(WIDTHS, net.filters, net.shifts):
        response = _spread(embedded, width) @ weights
        if with_places:
            places.append(response.argmax(axis=1))
        pooled.append(np.maximum(response.max(axis=1) + shift, 0))
    pooled = np.concatenate(pooled, axis=1)
    return (pooled, places, embedded) if with_places else pooled


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    return _softmax(_features(net, windows) @ net.out + net.out_shift)


def train_network(texts: list[str], languages: list[str], rounds: int = 12, rate: float = 0.003, seed: int = 1) -> Network:
    """A network fitted to the windows of ``texts`` by Adam on the cross-entropy."""
    names, random = tuple(sorted(set(languages))), np.random.default_rng(seed)
    raw = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    windows, text, _ = cut_windows(np.frombuffer(b"".join(raw) or b" ", np.uint8), bounds)
    wanted = np.array([names.index(x) for x in languages])[text]
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    total = FILTERS * len(WIDTHS)
    net = Network(
        names,
        random.standard_normal((256, EMBEDDED)).astype(np.float32),
        [draw(w * EMBEDDED, FILTERS) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        draw(total, len(names)),
        np.zeros(len(names), np.float32),
    )
    weights = [net.embedding, *net.filters, *net.shifts, net.out, net.out_shift]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            step += 1
            for w, g, (m, v) in zip(weights, _gradients(net, windows[batch], wanted[batch]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: Network, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    pooled, places, embedded = _features(net, windows, with_places=True)
    error = _softmax(pooled @ net.out + net.out_shift)
    error[np.arange(len(wanted)), wanted] -= 1
    error /= len(wanted)
    back = (error @ net.out.T) * (pooled > 0)
    embedding, filters, shifts = np.zeros_like(net.embedding), [], []
    rows = np.arange(len(windows))[:, None]
    for k, (width, place) in enumerate(zip(WIDTHS, places)):
        own = back[:, k * FILTERS : (k + 1) * FILTERS]
        seen = _spread(embedded, width)[rows, place]
        filters.append(np.einsum("bfd,bf->df", seen, own))
        shifts.append(own.sum(axis=0))
        to_bytes = own[:, :, None] * net.filters[k].T[None]
        read = windows[rows[:, :, None], place[:, :, None] + np.arange(width)]
        np.add.at(embedding, read, to_bytes.reshape(*read.shape, EMBEDDED))
    return [embedding, *filters, *shifts, pooled.T @ error, error.sum(axis=0)]


def training_sample(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> list:
    """``SAMPLE_TEXTS`` texts of each language, ``SAMPLE_CHARS`` characters from a place that the id decides."""
    named = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    excess = F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1
    order = F.xxhash64(id_col, text_col)
    piece = F.substring(F.col(text_col), F.pmod(order, excess).cast("int") + 1, F.lit(SAMPLE_CHARS))
    rows = named.select(F.col(lang_col).alias("lang"), order.alias("order"), piece.alias("text"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).orderBy("lang", "rank").collect()


def learn_languages(labelled: DataFrame, **columns: str) -> Network | None:
    """A network for the languages of ``labelled``, or None where no row has a language and letters."""
    sample = training_sample(labelled, **columns)
    return train_network([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def predict_language(documents: DataFrame, net: Network | None, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letter, and any text where there is no
    network, gets ``und`` with score 0.  Columns of these names are replaced.  An
    empty table stays empty.
    """
    documents = documents.drop("lang_pred", "score")
    if net is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return documents.mapInArrow(lambda batches: _predictions(batches, net, text_col), schema)


def _predictions(batches: Iterator[pa.RecordBatch], net: Network, text_col: str) -> Iterator[pa.RecordBatch]:
    names = np.array([*net.languages, UNDETERMINED], object)
    for batch in text_slices(batches, text_col):
        texts = pc.fill_null(batch[text_col], "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        total = np.zeros((len(texts), len(net.languages)))
        if len(data):
            windows, text, length = cut_windows(data, bounds - bounds[0])
            for at in range(0, len(windows), 128):
                part = slice(at, at + 128)
                np.add.at(total, text[part], probabilities(net, windows[part]) * length[part, None])
        known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        best = np.where(known, total.argmax(axis=1), len(net.languages))
        score = np.where(known, total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9), 0.0)
        columns = [*batch.columns, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0.0, 1.0))]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that training leaves out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
