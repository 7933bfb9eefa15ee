"""Fill-in-the-middle examples, Merkle proofs and the quality classifier against plain versions and held-out rows."""

import random

import plain
from pyspark.sql import functions as F

from haze.llm import fill_in_middle, merkle, quality_classifier
from haze.llm.fill_in_middle import FRAME_BYTES

TEXTS = [
    None, "", " ", "a", "é", "one two", "tab\tand\nline", "price <P> mark", "\U0001f600\U0001f600 ab1c", "x" * (2 * FRAME_BYTES + 7),
    "añb " * 40_000, "1é" * FRAME_BYTES, "ab cd", "ab cd",
]


def _documents(spark):
    rows = [(None if i == 5 else i // 2 if i > 11 else i, t, "kept", "old") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, units string, n string")


def test_examples_equal_plain_ones_and_can_be_undone(spark):
    documents = _documents(spark)
    stored = fill_in_middle.store_frames(documents)
    for seed in (1, 2):
        examples = fill_in_middle.fill_in_middle(stored, seed)
        want = [(r.doc_id, *plain.fill_in_middle(r.doc_id, r.text, seed), r.text or "") for r in documents.collect()]
        read = fill_in_middle.output_text(examples).collect()
        key = lambda r: tuple(map(str, r))
        assert sorted(map(tuple, read), key=key) == sorted((w[:-1] for w in want), key=key)
        checked = fill_in_middle.digest_examples(examples).collect()
        assert sorted(map(tuple, checked), key=key) == sorted(((*w[:5], plain.sha(w[5]), plain.sha(w[6])) for w in want), key=key)
    assert {r[1] for r in want} and {r[2] for r in want} == {"plain", "psm", "spm"}


def test_no_texts_give_no_examples(spark):
    stored = fill_in_middle.store_frames(_documents(spark).limit(0))
    assert fill_in_middle.digest_examples(fill_in_middle.fill_in_middle(stored)).collect() == []


def _check_manifest(rows, group_order):
    """``rows``: group, id, leaf, subroot, root, proof."""
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    groups = [sorted(by_group[g], key=lambda r: (r[1] is not None, r[1], r[2])) for g in group_order]
    trees = [plain.merkle_tree([r[2] for r in g]) for g in groups]
    root, tops = plain.merkle_tree([t[0] for t in trees])
    for members, (subroot, paths), top in zip(groups, trees, tops):
        assert {(r[3], r[4]) for r in members} == {(subroot, root)}
        # Equal leaves may take each other's place.
        assert sorted((r[2], [tuple(p) for p in r[5]]) for r in members) == sorted((r[2], [*p, *top]) for r, p in zip(members, paths))


def test_manifest_of_several_rounds_and_odd_ids(spark):
    rows = [("big", i * 37 - 40_000, f"t{i}") for i in range(2500)]
    rows += [(None, i, None) for i in range(3)] + [("one", 7, "x"), ("é", 2**40, "y"), ("é", -5, "z")]
    rows += [("twice", i % 4, f"r{i % 5}") for i in range(11)] + [("twice", None, "n"), ("twice", None, "m")]
    df = spark.createDataFrame(rows, "slot string, id long, root string")
    leaves = df.withColumn("digest", merkle.digest_values(F.col("id"), F.col("root"))).withColumn("kept", F.col("root"))
    got = merkle.build_manifest(leaves, "slot", "id", "digest")
    assert got.columns == ["slot", "id", "digest", "kept", "subroot", "root", "proof"]
    got = got.withColumn("folds", merkle.fold_proof(F.col("digest"), F.col("proof")) == F.col("root"))
    found = got.select("slot", "id", "digest", "subroot", "root", "proof", "folds", "kept").collect()
    assert len(found) == len(rows) and all(r.folds for r in found)
    assert sorted((r.slot or "", r.kept or "") for r in found) == sorted((g or "", t or "") for g, _, t in rows)
    _check_manifest(found, [None, "big", "one", "twice", "é"])
    assert all(r.digest == plain.sha(*("-" if v is None else f"{len(v)}:{v}" for v in (r.id if r.id is None else str(r.id), r.kept))) for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("a", 1, "leaf")], "lang string, doc_id long, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in merkle.build_manifest(one, "lang", "doc_id", "leaf").collect()] == [("leaf", "leaf", [])]
    assert merkle.build_manifest(one.limit(0), "lang", "doc_id", "leaf").collect() == []


def test_quality_of_held_out_texts(spark):
    # Invented prose and invented junk.
    r = random.Random(5)
    syllables = ["ta", "ren", "mo", "li", "sch", "ver", "on", "que"]
    word = lambda: "".join(r.choice(syllables) for _ in range(r.randrange(1, 4)))
    good = lambda: " ".join(word() for _ in range(r.randrange(20, 200))) + "."
    bad = lambda: " ".join(word().upper() + r.choice(["!!", "$$$", " | "]) for _ in range(r.randrange(20, 200)))
    rows = [(i, (good if i % 2 else bad)(), i % 2, "old") for i in range(600)] + [(None, None, None, "x"), (1000, "", None, "x"), (1001, bad() * 300, 0, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    classifier = quality_classifier.learn_quality(df, df.where(~quality_classifier.held_out()))
    found = quality_classifier.score_quality(df.withColumn("held_out", quality_classifier.held_out()), classifier).collect()
    assert len(found) == len(rows) and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in found)
    judged = [x.predicted == x.quality for x in found if x.held_out and x.quality is not None]
    assert len(judged) > 150 and sum(judged) / len(judged) > 0.97


def test_quality_without_labels(spark):
    df = spark.createDataFrame([(1, "some text", 1)], "doc_id long, text string, quality int")
    assert quality_classifier.learn_quality(df, df) is None
    assert [(r.score, r.predicted) for r in quality_classifier.score_quality(df, None).collect()] == [(0.5, 1)]
    assert quality_classifier.score_quality(df.limit(0), None).collect() == []
