"""Token sequences of fixed length, filled with whole documents by best fit.

Every partition packs its own pieces, longest first, each into the fullest
sequence that still has room.  Sequences that stay underfull are pieces
themselves in the next round, on an eighth of the partitions.  Rounds end when one
partition is left, or when a round has saved hardly any sequence.
"""

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.llm.batches import text_slices
from haze.session import materialize, materialize_observed

LENGTH, END_OF_TEXT = 1024, 2
#: The one mark that a text may contain as a token of its own.
MARKS = {"<|endoftext|>": 50256}
#: A sequence filled to this share is final; partitions per task of the next round.
FULL, MERGED = 0.99, 8
#: A round that saves a smaller share of its sequences is the last one.
LEAST_SAVED = 0.01
PACKED_AT_ONCE = 200_000
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding whose ranks are in ``path``: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=MARKS)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut_pieces(documents: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most 1024 tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document is the ids of its text (null: none) and an end mark.  Only
    longer ones are cut, into whole sequences after a first piece of what remains.
    ``ranks`` is a file that every executor has, by default in ``TOKENIZER_DIR``.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _encode(batches, ranks or default_ranks()), PIECES)


def _encode(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks)
    for batch in text_slices(batches, "text"):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), END_OF_TEXT], "<u4")
            first = len(ids) % LENGTH or LENGTH
            bounds = [0, *range(first, len(ids) + 1, LENGTH)]
            rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])


def best_fit(lengths: np.ndarray, room: int = LENGTH) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of every length, longest first into the fullest bin with room, and the fill of the bins."""
    place, offset, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    free: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0  # bit r is set if a bin has r left
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = some >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            bin_ = free[left].pop()
            if not free[left]:
                some ^= 1 << left
        else:
            bin_, left = len(fill), room
            fill.append(0)
        place[i], offset[i] = bin_, fill[bin_]
        fill[bin_] += size
        if left > size:
            free[left - size].append(bin_)
            some |= 1 << (left - size)
    return place, offset, fill


def _pack(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    """Rows with ``to`` (a new sequence), ``shift`` (the place there) and ``fill`` (of the sequence)."""
    made = (level << 57) | (TaskContext.get().partitionId() << 32)
    waiting, n = [], 0

    def packed():
        nonlocal made
        table = pa.Table.from_batches(waiting).combine_chunks()
        place, offset, fill = best_fit(table["length"].to_numpy())
        out = table.append_column("to", pa.array(place + made)).append_column("shift", pa.array(offset)).append_column("fill", pa.array(np.array(fill, np.int64)[place]))
        made += len(fill)
        return out.to_batches()

    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= PACKED_AT_ONCE:
            yield from packed()
            waiting, n = [], 0
    if n:
        yield from packed()


def pack_sequences(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; lengths in a sequence add up to 1024 at most.

    Offsets have no gaps.  Sequence numbers only tell sequences apart.  Every
    row is placed, repeated ones too.  An empty table stays empty.
    """
    added = ", to long, shift long, fill long"
    first = materialize(pieces.mapInArrow(lambda b: _pack(b, 0), f"{_fields(pieces)}{added}"), "packed")
    underfull = first.where(F.col("fill") < FULL * LENGTH).groupBy("to").agg(F.max("fill").alias("length"))
    # Where each sequence of the first round stands: in ``at`` after ``by`` tokens, of which ``length`` are filled.
    moves = underfull.select(F.col("to").alias("from"), F.col("to").alias("at"), F.lit(0).cast("long").alias("by"), "length")
    final, tasks, level = [], max(1, first.rdd.getNumPartitions() // MERGED), 1
    while True:
        bins = moves.groupBy("at").agg(F.max("length").alias("length")).coalesce(tasks).mapInArrow(lambda b, level=level: _pack(b, level), f"at long, length long{added}")
        bins, packed = materialize_observed(bins, [F.count(F.lit(1)).alias("before"), F.count_if(F.col("shift") == 0).alias("after")], "merged")
        moved = moves.drop("length").join(bins.drop("length"), "at")
        moves = materialize(moved.select("from", F.col("to").alias("at"), (F.col("by") + F.col("shift")).alias("by"), F.col("fill").alias("length")), "moves")
        if tasks == 1 or packed["after"] > (1 - LEAST_SAVED) * packed["before"]:
            break
        final.append(moves.where(F.col("length") >= FULL * LENGTH))
        moves = moves.where(F.col("length") < FULL * LENGTH)
        tasks, level = max(1, tasks // MERGED), level + 1
    moves = reduce(DataFrame.union, final, moves).select(F.col("from").alias("to"), "at", "by")
    placed = first.join(moves, "to", "left")
    return placed.select(*pieces.columns, F.coalesce("at", "to").alias("sequence_id"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("offset"))


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
