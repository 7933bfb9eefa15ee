"""A mix of sources in given proportions, by weighted fair queueing.

Every source deals out its documents in a shuffled order, up to three times
over.  A copy's virtual finish time is the number of words its source has dealt
by then, divided by the source's target.  All copies line up by finish time, and
the line is cut where the mix has its total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.llm.running import with_running_total
from haze.llm.text import word_count
from haze.session import materialize

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3


def source_targets(sizes: dict, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> dict:
    """Words each source is to give, for a mix as large as all sources together.

    Sources in order of their names, null last, weigh as ``weights`` says, over
    and over.  None gives more than ``most`` times its size; what it can't give
    is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, targets, waiting = sum(sizes.values()), {}, set(order)
    while waiting:
        unit = (total - sum(targets.values())) / sum(weight[s] for s in waiting)
        full = {s for s in waiting if unit * weight[s] > most * sizes[s]}
        targets |= {s: float(most * sizes[s]) if full else unit * weight[s] for s in full or waiting}
        waiting = waiting - full if full else set()
    return targets


def mix_sources(
    documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None, weights: tuple = WEIGHTS, seed: int = 0
) -> DataFrame:
    """``documents`` with ``size, source_size, target, copies``.

    ``copies`` (0 to 3) says how often the mix takes a document.  ``size`` is
    the number of words in the column ``text`` unless given; a null text has
    none.  A null source is a source of its own, the last.  The shuffled order
    depends on ids and ``seed`` alone, so runs agree; rows that share an id are
    taken together.
    Columns of these names are replaced.  There is one weight for each source, so their list is
    assumed to fit the driver.  An empty table stays empty.
    """
    documents = documents.drop("source_size", "target", "copies")
    turn = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = documents.withColumn("size", word_count(F.col("text")) if size is None else size)
    thin = materialize(sized.select(F.col(source_col).alias("source"), turn.alias("turn"), "size"), "sizes")
    sizes = {r["source"]: r["n"] for r in thin.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes, weights)
    sources = thin.sparkSession.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "__of string, source_size long, target double")
    last = _last_copies(thin, sources, sum(sizes.values()))
    sources = sources.join(last, F.col("__of").eqNullSafe(F.col("source")), "left").drop("source")
    joined = sized.withColumn("__turn", turn).join(F.broadcast(sources), F.col(source_col).eqNullSafe(F.col("__of")))
    copies = F.coalesce(F.col("__round") + (F.col("__turn") <= F.col("__last_turn")).cast("int"), F.lit(0))
    return joined.withColumn("copies", copies).select(*documents.columns, *[c for c in ("size", "source_size", "target", "copies") if c not in documents.columns])


def _last_copies(thin: DataFrame, sources: DataFrame, budget: int) -> DataFrame:
    """``source, __round, __last_turn``: the last copy that each source gives to the mix."""
    dealt = with_running_total(thin, ["source"], ["turn"], "size", "dealt", equals_together=True)
    given = dealt.join(F.broadcast(sources.where("target > 0")), F.col("source").eqNullSafe(F.col("__of")))
    rounds = given.select("source", "turn", "size", "source_size", "target", "dealt", F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))).alias("round"))
    finish = (F.col("round") * F.col("source_size") + F.col("dealt")) / F.col("target")
    line = rounds.select("source", "round", "turn", "size", finish.alias("finish"))
    line = with_running_total(line, [], ["finish"], "size", "sent", equals_together=True)
    last = line.where(F.col("sent") <= budget).groupBy("source").agg(F.max(F.struct("round", "turn")).alias("last"))
    return last.select("source", F.col("last.round").alias("__round"), F.col("last.turn").alias("__last_turn"))
