"""The corpus pipeline on odd documents: columns stay, and each stage does its part."""

import random

from corpus_pipeline import STAGES

from haze.session import materialize


def test_stages(spark):
    r = random.Random(9)
    prose = lambda: " ".join(f"wo{r.randrange(999)}rd" for _ in range(150))
    base = prose()
    near = base.replace("wo", "wo", 1).split()
    near[::40] = ["other"] * len(near[::40])
    texts = [base, base, " ".join(near), None, "12 34", *[prose() for _ in range(20)]]
    rows = [(i, t, "en" if i else None, f"s{i % 3}", i, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, score string")
    columns, left = docs.columns, {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, ""), name)
        left[name] = {x.doc_id for x in docs.select("doc_id").collect()}
        if name != "pack":
            assert docs.columns == columns
    everything = set(range(len(texts)))
    assert left["language"] == everything - {3, 4}
    assert left["line_dedup"] == everything - {1, 3, 4}
    assert left["pack"] == left["mix"] <= left["near_dedup"]
