"""Exact search for the largest inner products, by vector length.

Candidates are grouped by length, longest first, and queries are dealt to the
groups in blocks.  From the best scores known so far follows the cosine that a
vector of a group must reach: above 1 the group is left out for that query; a high
bound prunes by the query's largest coordinates, a low one by length alone.  What
remains is multiplied out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.llm.batches import sorted_groups
from haze.session import materialize

BLOCK, LENGTH_GROUPS = 4096, 16
#: From this cosine on, coordinates prune more than length does.
COORDINATE_COSINE, COORDINATES = 0.7, 8
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, v, length``: components times ``scale``, rounded down.

    Rows with a null id or vector, or with a null or non-finite component, are
    left out.  Equal rows count once.
    """
    usable = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    v = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).alias("vec_id"), v.alias("v")).distinct()
    return rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))))


def search(vectors: DataFrame, query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that fulfils ``query``.

    ``vectors`` as from ``whole_vectors``.  Returns ``query_id, rank, vec_id,
    score``; equal scores rank by the smaller id, and a query is no candidate of
    its own.  Only vectors of as many components are compared.  With fewer than
    ``k`` of them, all are returned; an empty table gives no rows.
    """
    vectors = materialize(vectors.withColumn("dims", F.size("v")), "vectors")
    cuts = vectors.select(F.percentile_approx("length", [i / LENGTH_GROUPS for i in range(1, LENGTH_GROUPS)], 1000)).first()[0]
    vectors = vectors.withColumn("group", sum(((F.col("length") > c).cast("int") for c in cuts or []), F.lit(0)))
    groups = vectors.groupBy("dims", "group").agg(F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    first = groups.groupBy("dims").agg(F.max("group").alias("first"))
    queries = vectors.where(query).select("vec_id", "v", "length", "dims").withColumn("bound", F.lit(None).cast("double"))
    rounds = queries.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks"))
    cells = groups.join(first, "dims").join(rounds, "dims").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    is_first = (F.col("group") == F.col("first")) & (F.col("block") == 0)
    start = materialize(_scores(vectors, queries, cells.where(is_first), k), "first-scores")
    bounds = start.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("bound"))
    rest = _scores(vectors, queries.drop("bound").join(bounds, "vec_id", "left"), cells.where(~is_first), k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = start.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _scores(vectors: DataFrame, queries: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` best scores of each query in each cell: one block of candidates, one of queries."""
    block = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    key = ["dims", "group", "block", "query_block"]
    fields = [*key, "is_query", "vec_id", "v", "length", "bound"]
    within_reach = F.col("bound").isNull() | (F.col("length") * F.col("longest") >= F.col("bound") * (1 - 1e-9))
    asked = queries.join(cells, "dims").where(within_reach).withColumns({"query_block": block(F.col("query_blocks")), "is_query": F.lit(1)})
    # Candidates only go to the blocks that have a query within reach of their group.
    reached = asked.groupBy("dims", "group", "block", "blocks").agg(F.collect_set("query_block").alias("query_blocks"))
    candidates = (
        vectors.join(cells.select("dims", "group", "blocks").distinct(), ["dims", "group"])
        .withColumn("block", block(F.col("blocks")))
        .join(reached.drop("blocks"), ["dims", "group", "block"])
        .withColumn("query_block", F.explode("query_blocks"))
        .withColumns({"is_query": F.lit(0), "bound": F.lit(None).cast("double")})
    )
    dealt = candidates.select(*fields).unionByName(asked.select(*fields)).repartition(*key).sortWithinPartitions(*key, "is_query")
    return dealt.mapInArrow(lambda batches: _search_cells(batches, key, k), FOUND)


def _search_cells(batches: Iterator[pa.RecordBatch], key: list[str], k: int) -> Iterator[pa.RecordBatch]:
    for table, bounds in sorted_groups(batches, key):
        is_query, ids, length = (table[c].to_numpy() for c in ("is_query", "vec_id", "length"))
        limit = table["bound"].to_numpy()
        for a, b in zip(bounds[:-1], bounds[1:]):
            v = table["v"].slice(a, b - a).combine_chunks().flatten().to_numpy().reshape(b - a, -1)
            middle = a + int((is_query[a:b] == 0).sum())
            if a < middle < b:
                yield _search_block(ids[a:middle], v[: middle - a], length[a:middle], ids[middle:b], v[middle - a :], length[middle:b], limit[middle:b], k)


def _search_block(ids, vectors, length, query_ids, queries, query_length, limit, k) -> pa.RecordBatch:
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    if length[0] * query_length.max() < 2**52:  # then floating-point products are whole numbers
        vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    found = []
    for i, q in enumerate(queries):
        near = np.arange(len(ids))
        if np.isfinite(limit[i]) and limit[i] > 0:
            least = limit[i] * (1 - 1e-9)
            near = near[: np.searchsorted(-length, -least / query_length[i], side="right")]
            if len(near) and least / (query_length[i] * length[0]) >= COORDINATE_COSINE:
                large = np.argsort(-np.abs(q))[:COORDINATES]
                part = vectors[near][:, large].astype(np.float64)
                rest = np.sqrt(np.maximum(length[near] ** 2 - (part**2).sum(axis=1), 0))
                own_rest = np.sqrt(max(query_length[i] ** 2 - float((q[large].astype(np.float64) ** 2).sum()), 0))
                near = near[part @ q[large] + rest * own_rest >= least - 1e-6]
        near = near[ids[near] != query_ids[i]]
        scores = (vectors[near] @ q).astype(np.int64)
        if len(near) > k:
            high = scores >= np.partition(scores, -k)[-k]
            near, scores = near[high], scores[high]
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), query_ids[i]), ids[near][best], scores[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])
