"""Removal of passages that an earlier document already has.

A block is a run of fifty words, wherever it starts, so that a passage is found
however its text is broken.  A word goes if a block around it stands in a document
with a smaller id, whichever one that is.

Few blocks need to be compared.  A line is a run of sixteen words, and each block is
filed under the line with the smallest hash among its first 32.  Equal blocks are
filed under equal lines, so only blocks whose line several documents have are
looked up, each by its own hash.  The holders of a very common block are dealt to
many tasks, and only the first one of each task is compared with those of the others.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.llm.batches import text_slices
from haze.llm.words import Words, distinct_sets, mix, sequence_hashes, split_words
from haze.session import materialize

LINE_WORDS, KEPT_OF, BLOCK_WORDS = 16, 32, 50
#: A line with more holders is common; the holders of its blocks are dealt into so many parts.
COMMON_HOLDERS, PARTS = 50_000, 1024


def delete_repeated_blocks(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with blocks removed that a document with a smaller id has, and ``removed_words``.

    The first document with a passage keeps it.  Texts without such a block,
    empty and null ones come back as they are, with ``removed_words`` 0; so do
    rows with a null id.  Rows that share an id aren't compared with each other.
    A column ``removed_words`` is replaced.
    """
    documents = documents.drop("removed_words")
    doc_id = F.col(id_col).cast("long")
    named = documents.where(F.col(id_col).isNotNull())
    lines = named.select(doc_id.alias("__id"), F.col(text_col).alias("text")).mapInArrow(_kept_lines, "id long, hash long")
    lines = materialize(lines, "lines")
    several = lines.groupBy("hash").agg((F.count(F.lit(1)) > COMMON_HOLDERS).alias("common"), F.min("id").alias("first"), F.max("id").alias("last"))
    # Written first, so that the join can broadcast a small table and split the rows of a common line.
    several = materialize(several.where("last > first").select("hash", "common"), "shared-lines")
    common = F.collect_list(F.when(F.col("common"), F.col("hash"))).alias("__common")
    shared = _by_document(lines.join(several, "hash"), common)
    # Both joins take the documents by id, with all columns, so that they share one shuffle.
    blocks = named.join(shared, doc_id == F.col("__id")).mapInArrow(lambda batches: _shared_blocks(batches, text_col), "id long, hash long, common boolean")
    repeated = _by_document(_after_the_first(blocks))
    joined = named.join(repeated, doc_id == F.col("__id"), "left").drop("__id")
    none = F.lit(0).cast("long").alias("removed_words")
    schema = documents.select("*", none).schema
    nameless = documents.where(F.col(id_col).isNull()).select("*", none)
    return joined.mapInArrow(lambda batches: _without_blocks(batches, text_col), schema).union(nameless)


def _by_document(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy(F.col("id").alias("__id")).agg(F.collect_list("hash").alias("__hashes"), *more)


def _after_the_first(blocks: DataFrame) -> DataFrame:
    """``id, hash`` of the blocks that a smaller id has too."""
    part = F.when(F.col("common"), 1 + F.pmod(F.xxhash64("id"), F.lit(PARTS))).otherwise(0)
    holders = Window.partitionBy("hash", "part")
    # ``dealt`` equals ``part``, but a filter on it stays above the window, so that both uses share one shuffle.
    found = blocks.select("id", "hash", part.alias("part")).withColumns({"first": F.min("id").over(holders), "dealt": F.max("part").over(holders)})
    firsts = found.where("dealt > 0 and id = first").select("id", "hash", F.min("id").over(Window.partitionBy("hash")).alias("first"))
    return found.select("id", "hash", "first").union(firsts).where("id > first").select("id", "hash")


class Blocks(NamedTuple):
    """Every block of several texts: its text, its first word there, the line it is filed under, and its hash."""

    words: Words
    text: np.ndarray
    at: np.ndarray
    line: np.ndarray
    hash: np.ndarray


def _blocks(texts: pa.Array) -> Blocks:
    words = split_words(texts)
    lines, bounds = sequence_hashes(words, LINE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    least, span = lines.copy(), 1
    while span < KEPT_OF:  # the minimum over so many lines, doubled each time
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    last = BLOCK_WORDS - LINE_WORDS  # the line that ends with the block
    n = max(len(lines) - last, 0)
    start = np.flatnonzero(text[:n] == text[last : last + n])
    whole = lines[start]
    for line in (LINE_WORDS, 2 * LINE_WORDS, last):
        whole = mix(whole) + lines[start + line]
    return Blocks(words, text[start], start - bounds[text[start]], least[start], mix(whole))


def _hash_rows(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes.view(np.int64))], ["id", "hash"])


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that blocks are filed under, once for blocks in a row."""
    for batch in text_slices(batches, "text"):
        found = _blocks(batch["text"])
        new = np.ones(len(found.line), bool)
        new[1:] = (found.line[1:] != found.line[:-1]) | (found.text[1:] != found.text[:-1])
        yield _hash_rows(batch["__id"].to_numpy()[found.text[new]], found.line[new])


def _shared_blocks(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The blocks filed under one of the lines in ``__hashes``, each once for a text."""
    for batch in text_slices(batches, text_col):
        found = _blocks(batch[text_col])
        line = found.line.view(np.int64)
        filed = np.isin(line, batch["__hashes"].flatten().to_numpy())
        common = filed & np.isin(line, batch["__common"].flatten().to_numpy())
        for some, is_common in ((filed & ~common, False), (common, True)):
            bounds = np.searchsorted(found.text[some], np.arange(batch.num_rows + 1))
            hashes, bounds = distinct_sets(found.hash[some], bounds)
            rows = _hash_rows(np.repeat(batch["__id"].to_numpy(), np.diff(bounds)), hashes)
            yield rows.append_column("common", pa.array(np.full(len(hashes), is_common)))


def _without_blocks(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text_col):
        repeated = batch["__hashes"]
        changed = np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False))
        texts, removed = batch[text_col], np.zeros(batch.num_rows, np.int64)
        if len(changed):
            some = texts.take(pa.array(changed))
            new, removed[changed] = delete_blocks(some, repeated.take(pa.array(changed)))
            texts = pc.replace_with_mask(texts, repeated.is_valid(), pa.array(new, texts.type))
        names = [n for n in batch.schema.names if n != "__hashes"]
        yield pa.RecordBatch.from_arrays([*[texts if n == text_col else batch[n] for n in names], pa.array(removed)], [*names, "removed_words"])


def delete_blocks(texts: pa.Array, repeated: pa.Array) -> tuple[list[str | None], list[int]]:
    """``texts`` without the blocks whose hashes are in each one's ``repeated``, and the numbers of words removed."""
    found, out, removed = _blocks(texts), texts.to_pylist(), []
    bounds = np.searchsorted(found.text, np.arange(len(texts) + 1))
    before = np.cumsum([0, *pc.fill_null(pc.binary_length(texts), 0).to_pylist()])
    for i, text in enumerate(out):
        a, b = bounds[i : i + 2]
        at = found.at[a:b][np.isin(found.hash[a:b].view(np.int64), repeated[i].values.to_numpy())]
        first, end = found.words.first[i : i + 2]
        edge = np.zeros(end - first + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + BLOCK_WORDS, -1)
        gone = np.cumsum(edge) > 0
        removed.append(int(gone.sum()))
        if removed[-1]:
            raw, kept, done = text.encode(), [], 0
            starts = np.append(found.words.start[first:end] - before[i], len(raw))
            for start, stop in np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2):
                kept.append(raw[done : starts[start]])
                done = starts[stop]
            out[i] = b"".join([*kept, raw[done:]]).decode()
    return out, removed
