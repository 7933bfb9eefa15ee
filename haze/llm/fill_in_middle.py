"""Fill-in-the-middle examples from texts that are stored as seekable compressed frames.

A text is kept as independent zstandard frames with the number of units and
characters before each.  A unit is a run of ASCII letters or any other single
character.  To cut a text after some unit, only the frame with the cut is
unpacked; all others are copied as they are.  Frames in a row are a zstandard stream,
so an example can be read without ever holding all of its text.

``store_frames`` writes the frames once; ``fill_in_middle`` then makes other
examples from them for every seed.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from haze.llm.batches import text_slices

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of 100 texts, so many are rearranged, and of 100 of those so many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
FRAMES = {"frames": pa.list_(pa.binary()), "units": pa.list_(pa.int64()), "chars": pa.list_(pa.int64()), "marked": pa.bool_()}


def _pack(raw: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(raw)


def _unpack(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


_MARKS = {mark: _pack(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}


def unit_starts(raw: bytes, within: bool = False) -> np.ndarray:
    """Places in ``raw`` (UTF-8) where a unit starts; ``within`` tells that letters come before it."""
    data = np.frombuffer(raw, np.uint8)
    letter = ((data | 32) - np.uint8(97)) < 26
    goes_on = letter.copy()
    goes_on[1:] &= letter[:-1]
    goes_on[:1] &= within
    return np.flatnonzero(((data & 0xC0) != 0x80) & ~goes_on)


def count_chars(raw: bytes) -> int:
    return int(((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80).sum())


def cut_frames(raw: bytes, size: int = FRAME_BYTES) -> tuple[list[bytes], list[int], list[int]]:
    """Frames of about ``size`` bytes, and the units and characters before each and in all."""
    frames, units, chars, at, within = [], [0], [0], 0, False
    while at < len(raw):
        end = min(at + size, len(raw))
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end += 1
        part = raw[at:end]
        frames.append(_pack(part))
        units.append(units[-1] + len(unit_starts(part, within)))
        chars.append(chars[-1] + count_chars(part))
        at, within = end, part[-1:].isalpha()
    return frames, units, chars


def store_frames(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the text as ``frames``, ``units``, ``chars`` and ``marked`` (it contains a mark).

    Null and empty texts have no frames.  Columns of these names are replaced;
    an empty table stays empty.
    """
    kept = documents.drop(*FRAMES)
    others = [c for c in kept.columns if c != text_col]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*others).schema.fields],
                        "frames array<binary>, units array<long>, chars array<long>, marked boolean"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = [t.as_py() or "" for t in batch[text_col]]
            columns = [*zip(*(cut_frames(t.encode()) for t in texts)), [any(m.decode() in t for m in _MARKS) for t in texts]]
            arrays = [pa.array(c, kind) for c, kind in zip(columns, FRAMES.values())]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], *arrays], [*others, *FRAMES])

    return kept.mapInArrow(store, schema)


class _Cut:
    """A place in a stored text: its frame, the byte there, and the characters before it."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int], unit: int):
        if unit == units[-1]:
            self.frame, self.byte, self.chars = len(frames), 0, chars[-1]
            return
        self.frame = int(np.searchsorted(units, unit, side="right")) - 1
        raw = _unpack(frames[self.frame])
        starts = unit_starts(raw)
        starts = starts[len(starts) - (units[self.frame + 1] - units[self.frame]) :]  # without the end of a run of letters
        self.byte = int(starts[unit - units[self.frame]])
        self.chars = chars[self.frame] + count_chars(raw[: self.byte])


def _between(frames: list[bytes], a: _Cut | None, b: _Cut | None) -> list[bytes]:
    """Frames of the text from ``a`` (None: its start) to ``b`` (None: its end)."""
    first, skip = (a.frame, a.byte) if a else (0, 0)
    last, stop = (b.frame, b.byte) if b else (len(frames), 0)
    if first == last:
        return [_pack(_unpack(frames[first])[skip:stop])] if stop > skip else []
    head = [_pack(_unpack(frames[first])[skip:])] if skip else [frames[first]]
    return head + frames[first + 1 : last] + ([_pack(_unpack(frames[last])[:stop])] if stop else [])


def make_example(key: str, frames: list[bytes], units: list[int], chars: list[int], marked: bool):
    """``n, form, prefix_chars, middle_chars, output`` of one stored text; ``key`` decides on form and cuts."""
    n, digest = units[-1], hashlib.sha256(key.encode()).hexdigest()
    one, two, rearranged, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not n or marked or rearranged % 100 >= REARRANGED:
        return n, "plain", None, None, frames
    a, b = (_Cut(frames, units, chars, k) for k in sorted((one % (n + 1), two % (n + 1))))
    prefix = [_MARKS[PREFIX], *_between(frames, None, a)]
    suffix = [_MARKS[SUFFIX], *_between(frames, b, None)]
    form, parts = ("spm", suffix + prefix) if order % 100 < SUFFIX_FIRST else ("psm", prefix + suffix)
    return n, form, a.chars, b.chars - a.chars, [*parts, _MARKS[MIDDLE], *_between(frames, a, b)]


_EXAMPLE = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.list_(pa.binary())}


def fill_in_middle(stored: DataFrame, seed: int = 1, id_col: str = "doc_id") -> DataFrame:
    """An example from every stored text: ``<id>, n, form, prefix_chars, middle_chars, output``.

    ``output`` holds the frames of the example.  ``psm`` gives prefix, suffix and
    middle, ``spm`` suffix, prefix and middle, each after its mark; ``plain``
    leaves the text alone, as for an empty one or one that contains a mark.  Rows
    with equal ids are cut alike; a null id counts as an empty one.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_col].to_pylist()
            made = [make_example(f"{seed}:{'' if i is None else i}", *(batch[c][k].as_py() for c in FRAMES)) for k, i in enumerate(ids)]
            columns = zip(*made) if made else [[]] * len(_EXAMPLE)
            yield pa.RecordBatch.from_arrays([batch[id_col], *[pa.array(c, t) for c, t in zip(columns, _EXAMPLE.values())]], [id_col, *_EXAMPLE])

    kind = stored.schema[id_col].dataType.simpleString()
    return stored.select(id_col, *FRAMES).mapInArrow(examples, f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def restore_frames(output: list[bytes], form: str) -> list[bytes]:
    """The frames of an example in the order of its text, without the marks."""
    if form == "plain":
        return output
    at = {}
    for i, frame in enumerate(output):
        if zstandard.frame_content_size(frame) == len(PREFIX) and (raw := _unpack(frame)) in _MARKS:
            at[raw] = i
    ends = sorted(at.values()) + [len(output)]
    part = {mark: output[i + 1 : ends[ends.index(i) + 1]] for mark, i in at.items()}
    return part[PREFIX] + part[MIDDLE] + part[SUFFIX]


def digest_frames(frames: Iterable[bytes]) -> str:
    """SHA-256 of what the frames hold, one frame at a time."""
    total = hashlib.sha256()
    for frame in frames:
        total.update(_unpack(frame))
    return total.hexdigest()


def digest_examples(examples: DataFrame) -> DataFrame:
    """``examples`` with ``output_sha256`` and ``restored_sha256``, of the text put together again, instead of ``output``."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = (batch[c] for c in ("output", "form"))
            both = [(digest_frames(o), digest_frames(restore_frames(o, f))) for o, f in ((o.as_py(), f.as_py()) for o, f in zip(outputs, forms))]
            columns = zip(*both) if both else [[], []]
            others = [c for c in batch.schema.names if c != "output"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], *[pa.array(c, pa.string()) for c in columns]], [*others, "output_sha256", "restored_sha256"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in examples.drop("output").schema.fields]
    return examples.mapInArrow(digests, ", ".join([*fields, "output_sha256 string, restored_sha256 string"]))


def output_text(examples: DataFrame) -> DataFrame:
    """``examples`` with ``output`` as text."""
    schema = ", ".join(f"`{f.name}` {'string' if f.name == 'output' else f.dataType.simpleString()}" for f in examples.schema.fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([b"".join(map(_unpack, o.as_py())).decode() for o in batch["output"]], pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == "output" else batch[c] for c in batch.schema.names], batch.schema.names)

    return examples.mapInArrow(read, schema)
