"""Groups of documents that share most of their word shingles, by MinHash.

A document's set holds its distinct shingles of five consecutive words, A-Z
lower-cased.  Documents with a Jaccard similarity of at least 0.75 are linked,
and linked documents form a group.

1. Every set gets the minima of 240 universal hash functions, in 48 bands of 5.
   Two sets of similarity 0.75 agree on a whole band but for 3 cases in a million.
2. Sets of one band value are compared by their signatures.  Those whose
   estimate may still mean 0.75 form families, found as connected components.
3. Families are compared on their full sets, and the links that hold give the
   groups, again as connected components.

Equal sets are reduced to one beforehand.  A band value or a family with many
sets is dealt out in blocks, each pair of blocks to its own task, so no task
holds a whole large group; a task returns one link for each set it connects,
never all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.llm.batches import sorted_groups, text_slices
from haze.llm.components import connected_components
from haze.llm.words import distinct_sets, mix, sequence_hashes, split_words
from haze.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 48, 5
#: Minima kept for the estimate, a byte each.  The estimate of a similarity of
#: 0.75 strays below the bound in one case in 300,000.
KEPT, LEAST_ESTIMATE = 128, 0.57
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1_000_000

_RANDOM = np.random.default_rng(5)
_FACTOR = _RANDOM.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_BAND = _RANDOM.integers(1, 2**63, (BANDS, ROWS + 1), dtype=np.uint64) | np.uint64(1)


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the group, ``kept`` is true for the
    row that bears it.  Texts without words (or null) have no shingles and are
    linked with nothing.  Rows with a null id are linked with nothing and kept.
    Rows that share an id count as one document.  An empty table gives none.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(texts.mapInArrow(_signatures, _SIGNATURES), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    sets = rows.where("n_shingles > 0 and doc_id is not null")
    nodes = sets.groupBy(*same).agg(F.min("doc_id").alias("node"))
    firsts = sets.join(nodes.select(*same, F.col("node").alias("doc_id")), [*same, "doc_id"], "left_semi").dropDuplicates([*same, "doc_id"])
    families = _families(materialize(firsts.select(F.col("doc_id").alias("node"), "n_shingles", "kept_minima", "bands"), "sets"))
    groups = connected_components(_links(texts, materialize(families, "families")), "node", "to")
    named = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    found = rows.where("doc_id is not null").join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    nameless = rows.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(nameless).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


_SIGNATURES = "doc_id long, n_shingles long, print_a long, print_b long, kept_minima binary, bands array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, minima and band values of each text's shingle set."""
    for batch in text_slices(batches, "text"):
        sets, bounds = distinct_sets(*sequence_hashes(split_words(batch["text"], lower=True), SHINGLE_WORDS))
        size = np.diff(bounds)
        full = np.flatnonzero(size)
        prints = np.zeros((2, len(size)), np.uint64)
        kept = np.zeros((len(size), KEPT), np.uint8)
        bands = np.zeros((len(size), BANDS), np.uint64)
        if len(full):
            starts = bounds[:-1][full]
            prints[0, full] = np.add.reduceat(sets, starts)
            prints[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts)
            low = (sets >> np.uint64(32)).astype(np.uint32)
            minima = np.empty((BANDS * ROWS, len(full)), np.uint32)
            for k in range(BANDS * ROWS):
                np.minimum.reduceat(low * _FACTOR[k] + _SHIFT[k], starts, out=minima[k])
            kept[full] = ((minima[:KEPT] * np.uint32(0x9E3779B1)) >> np.uint32(24)).T
            wide = minima.astype(np.uint64).reshape(BANDS, ROWS, -1)
            bands[full] = mix((wide * _BAND[:, :ROWS, None]).sum(axis=1, dtype=np.uint64) + _BAND[:, ROWS, None]).T
        columns = [
            batch["doc_id"],
            pa.array(size.astype(np.int64)),
            *(pa.array(p.view(np.int64)) for p in prints),
            pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEPT), len(size), [None, pa.py_buffer(kept)]).cast(pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print_a", "print_b", "kept_minima", "bands"])


def _cells(node: Column, blocks: Column) -> Column:
    """Numbers of the block pairs that a row belongs to, when its group is dealt into ``blocks``."""
    own = F.pmod(F.xxhash64(node), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def _families(sets: DataFrame) -> DataFrame:
    """``node, component`` of sets that may be similar, by signature."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(BLOCK_SETS)).cast("long")
    members = banded.join(shared, "band").select("node", "band", F.explode(_cells(F.col("node"), blocks)).alias("cell"))
    members = members.join(sets.select("node", "n_shingles", "kept_minima"), "node")
    dealt = members.repartition(F.col("band"), F.col("cell")).sortWithinPartitions("band", "cell")
    return connected_components(dealt.mapInArrow(_alike_by_signature, "node long, to long"), "node", "to")


def _alike_by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the sets of each band value whose signatures may mean similarity."""
    need = int(np.ceil(KEPT * LEAST_ESTIMATE))
    for table, bounds in sorted_groups(batches, ["band", "cell"]):
        node, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        minima = np.frombuffer(b"".join(table["kept_minima"].to_pylist()), np.uint8).reshape(-1, KEPT)

        def alike(i, others):
            fits = 100 * np.minimum(size[i], size[others]) >= SIMILARITY_PERCENT * np.maximum(size[i], size[others])
            return fits & ((minima[i] == minima[others]).sum(axis=-1) >= need)

        pairs = bounds[:-1][np.diff(bounds) == 2]
        pairs = pairs[alike(pairs, pairs + 1)]
        links = [(node[pairs], node[pairs + 1])]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 2:
                links += [(np.full(len(x), node[i]), node[x]) for i, x in spanning_links(np.arange(a, b), alike)]
        yield _link_batch(links)


def spanning_links(members: np.ndarray, alike) -> Iterator[tuple[int, np.ndarray]]:
    """Links enough to connect all members that ``alike(member, others)`` connects, each reached once."""
    rest = members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = alike(i, rest)
            if near.any():
                yield i, rest[near]
                queue.extend(rest[near])
                rest = rest[~near]


def _link_batch(links: list) -> pa.RecordBatch:
    ends = [np.concatenate([x[k] for x in links]) if links else np.zeros(0, np.int64) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in ends], ["node", "to"])


def _links(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Links that connect the members of each family whose full sets are similar."""
    own = families.withColumnRenamed("node", "doc_id")
    sets = materialize(texts.join(own, "doc_id").mapInArrow(_full_sets, "node long, family long, shingles binary"), "full-sets")
    size = F.ceil(F.sum(F.length("shingles")) / F.lit(8 * BLOCK_SHINGLES)).cast("long")
    blocks = sets.groupBy("family").agg(size.alias("blocks"))
    dealt = sets.join(blocks, "family").select("node", "family", "shingles", F.explode(_cells(F.col("node"), F.col("blocks"))).alias("cell"))
    dealt = dealt.repartition(F.col("family"), F.col("cell")).sortWithinPartitions("family", "cell")
    return dealt.mapInArrow(_alike_in_full, "node long, to long")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets, bounds = distinct_sets(*sequence_hashes(split_words(batch["text"], lower=True), SHINGLE_WORDS))
        shingles = pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component"], shingles], ["node", "family", "shingles"])


def _alike_in_full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the sets of each family that share enough shingles."""
    for table, bounds in sorted_groups(batches, ["family", "cell"]):
        node, links = table["node"].to_numpy(), []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                alike = _sharing([np.frombuffer(x, np.uint64) for x in table["shingles"].slice(a, b - a).to_pylist()])
                links += [(np.full(len(x), node[a + i]), node[a + x]) for i, x in spanning_links(np.arange(b - a), alike)]
        yield _link_batch(links)


def _sharing(sets: list[np.ndarray]):
    """A test of one set against others, by an index from shingle to the sets that hold it."""
    size = np.array([len(x) for x in sets])
    bounds = np.concatenate([[0], np.cumsum(size)])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), size)[np.argsort(code, kind="stable")]
    ends = np.cumsum(np.bincount(code))
    starts = np.concatenate([[0], ends[:-1]])

    def alike(i, others):
        own = code[bounds[i] : bounds[i + 1]]
        length = ends[own] - starts[own]
        at = np.repeat(starts[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(holder[at], minlength=len(sets))[others]
        return 100 * common >= SIMILARITY_PERCENT * (size[i] + size[others] - common)

    return alike
