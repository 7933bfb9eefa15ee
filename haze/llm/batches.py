"""Arrow batches inside tasks: text cut into bounded slices, sorted rows cut into groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Numpy needs some forty times this for a slice's temporary arrays.
SLICE_BYTES = 1 << 18


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``most`` text bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows that are sorted by the integer columns ``keys``.

    Yields a table and the bounds of its groups.  The last group of a batch
    waits for the next one, which may continue it.
    """
    waiting: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[0] = True
        for k in keys:
            v = table[k].to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting and all(waiting[0][k][0] == batch[k][batch.num_rows - 1] for k in keys):
            waiting.append(batch)
            continue
        table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
        bounds = cut(table)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        waiting = table.slice(bounds[-2]).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, cut(table)
