"""A Merkle tree over a table, with the proof of every row.

Rows are the leaves of one tree for each group, in the order of their ids, and the
groups' roots are the leaves of a tree on top.  No table is sorted for that.  The ids
of a group are kept as bitmaps of 32,768 bits, and a directory tells how many rows
come before each; the bits set before an id then give its slot.  Nodes with their
slots are gathered in arrays of 1,024, and each array is reduced by up to ten
levels at once, so that a tree of a billion rows takes three rounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.llm.running import with_running_total
from haze.session import materialize, materialize_observed

ID_BITS, SLOT_BITS = 15, 10


def digest_values(*values: Column) -> Column:
    """SHA-256 in hex of several values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest_pair(left: Column, right: Column) -> Column:
    return F.sha2(F.concat(left, right), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    step = lambda node, p: F.when(p["left"], digest_pair(p["digest"], node)).otherwise(digest_pair(node, p["digest"]))
    return F.aggregate(proof, digest, step)


def digest_proof(proof: Column) -> Column:
    return F.sha2(F.array_join(F.transform(proof, lambda p: p["digest"]), ""), 256)


def _same(**pairs: str) -> Column:
    """Equality of differently named columns, nulls included."""
    same = F.lit(True)
    for left, right in pairs.items():
        same &= F.col(left).eqNullSafe(F.col(right))
    return same


def number_slots(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with ``slot``, the place by ``id`` in its ``group`` from 0, and ``slots``; and the number of rows.

    ``leaves`` has ``group``, ``id``, ``digest`` and maybe more.  A bitmap can't tell
    equal ids apart, so pages with repeated or null ids are numbered by a running
    total, in the order of the digests where ids are equal.
    """
    bit = F.col("id").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    leaves = leaves.withColumn("page", F.shiftright("id", ID_BITS))
    pages = leaves.groupBy("group", "page").agg(F.bitmap_construct_agg(bit).alias("bitmap"), F.count(F.lit(1)).alias("rows"))
    repeats = F.col("rows") > F.bitmap_count("bitmap")
    checks = [F.sum("rows").alias("rows"), F.count_if(repeats).alias("repeats")]
    pages, found = materialize_observed(pages, checks, "bitmaps")
    if not found["rows"]:
        return leaves.drop("page").withColumns({"slot": F.lit(0).cast("long"), "slots": F.lit(0).cast("long")}), 0
    earlier = Window.partitionBy("group").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    directory = pages.select(
        F.col("group").alias("g"), F.col("page").alias("p"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy("group")).alias("slots"),
    )
    pages = pages.select(F.col("group").alias("of_group"), F.col("page").alias("of_page"), "bitmap", repeats.alias("repeats"))
    pages = pages.join(directory, _same(of_group="g", of_page="p")).drop("g", "p")
    placed = leaves.join(pages, _same(group="of_group", page="of_page"))
    byte = F.shiftright(bit, 3).cast("int")
    last = F.conv(F.hex(F.substring("bitmap", byte + 1, F.lit(1))), 16, 10).cast("long")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(7)).cast("int")) - 1
    rank = F.bitmap_count(F.substring("bitmap", F.lit(1), byte)) + F.bit_count(last.bitwiseAND(mask))
    columns = [*[c for c in leaves.columns if c != "page"], "slot", "slots"]
    slotted = placed.where(~F.col("repeats")).withColumn("slot", F.col("before") + rank).select(*columns)
    if found["repeats"]:
        again = placed.where("repeats").select(*leaves.columns, "before", "slots", F.lit(1).cast("long").alias("one"))
        again = with_running_total(again, ["group", "page"], ["id", "digest"], "one", "number")
        slotted = slotted.unionByName(again.withColumn("slot", F.col("before") + F.col("number") - 1).select(*columns))
    return slotted, found["rows"]


def _pair_up(level: Column) -> Column:
    """The next level of a tree: digests of every two nodes, and of a last one alone."""
    pairs = F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1))
    return F.transform(pairs, lambda i: digest_pair(F.get(level, i * 2), F.coalesce(F.get(level, i * 2 + 1), F.lit(""))))


def prove(nodes: DataFrame, rows: int) -> DataFrame:
    """``nodes`` with ``proof`` and ``root`` instead of ``slots``: siblings from the bottom up, and the root of their group.

    ``nodes`` has ``group``, ``slot``, ``slots``, ``digest`` and maybe more; slots have no gaps.
    ``rows`` is the largest number of nodes that a group can have.
    """
    others = [c for c in nodes.columns if c not in ("group", "slot", "slots")]
    height = F.when(F.col("slots") > 1, F.least(F.length(F.bin(F.col("slots") - 1)), F.lit(SLOT_BITS))).otherwise(0)
    steps = F.slice(F.array(*[F.lit(k) for k in range(SLOT_BITS)]), F.lit(1), height)
    gathered = nodes.groupBy("group", F.shiftright("slot", SLOT_BITS).alias("block"), "slots").agg(F.array_sort(F.collect_list(F.struct("slot", *others))).alias("nodes"))
    leaves = F.array(F.transform("nodes", lambda n: n["digest"]))
    tree = F.aggregate(steps, leaves, lambda levels, _: F.concat(levels, F.array(_pair_up(F.element_at(levels, -1)))))

    def proven(levels: Column, node: Column, place: Column) -> Column:
        up = lambda k: F.call_function("shiftright", place, k)
        sibling = lambda k: F.coalesce(F.get(F.get(levels, k), up(k).bitwiseXOR(F.lit(1))), F.lit(""))
        proof = F.transform(steps, lambda k: F.struct((up(k) % 2 == 1).alias("left"), sibling(k).alias("digest")))
        return F.struct(node["slot"].alias("slot"), *[node[c].alias(c) for c in others], proof.alias("proof"))

    def reduce(levels: Column) -> Column:
        root = F.element_at(F.element_at(levels, -1), 1)
        return F.struct(root.alias("root"), F.transform("nodes", lambda node, place: proven(levels, node, place)).alias("nodes"))

    # An array of one tree hands it on as a value; as a column it would be built again for every node.
    done = F.inline(F.transform(F.array(tree), reduce))
    reduced = materialize(gathered.select("group", "block", "slots", done), "tree")
    if rows <= 1 << SLOT_BITS:
        return reduced.select("group", F.inline("nodes"), "root").select("group", "slot", *others, "proof", "root")
    size = F.shiftright(F.col("slots") - 1, SLOT_BITS) + 1
    above = prove(reduced.select("group", F.col("block").alias("slot"), size.alias("slots"), F.col("root").alias("digest")), (rows - 1 >> SLOT_BITS) + 1)
    above = above.select(F.col("group").alias("g"), F.col("slot").alias("s"), F.col("proof").alias("higher"), "root")
    own = reduced.select("group", "block", F.inline("nodes")).join(above, _same(group="g", block="s"))
    return own.select("group", "slot", *others, F.concat("proof", "higher").alias("proof"), "root")


def build_manifest(leaves: DataFrame, group_col: str, id_col: str, digest_col: str) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` (of the table) and ``proof``.

    ``proof`` lists the siblings from the leaf to the root: ``left`` tells on which
    side, and ``digest`` is empty where a node is alone.  Groups follow each other by
    value, null first.  An empty table stays empty.  Columns of these names are replaced.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    others = [c for c in leaves.columns if c not in (group_col, id_col, digest_col)]
    plain = leaves.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), *[F.col(c).alias(f"__{i}") for i, c in enumerate(others)])
    slotted, rows = number_slots(plain)
    proven = materialize(prove(slotted, rows), "proofs")
    groups = proven.where("slot = 0").select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("root").alias("digest"), F.lit(1).cast("long").alias("one"))
    n = groups.count()
    numbered = with_running_total(groups, ["group"], ["name"], "one", "number")
    tops = prove(numbered.select("group", (F.col("number") - 1).alias("slot"), F.lit(n).cast("long").alias("slots"), "digest", "name"), n)
    tops = materialize(tops.select("name", F.col("proof").alias("higher"), F.col("root").alias("top")), "groups")
    whole = proven.join(tops, _same(group="name"))
    back = {group_col: "group", id_col: "id", digest_col: "digest"} | {c: f"__{i}" for i, c in enumerate(others)}
    return whole.select(*[F.col(back[c]).alias(c) for c in leaves.columns], F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "higher").alias("proof"))
