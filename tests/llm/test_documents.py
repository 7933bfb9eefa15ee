"""The corpus operators agree with plain versions, on odd rows too."""

import math
import random
import zlib
from collections import Counter, defaultdict

import plain
import pytest
from pyspark.sql import functions as F

from haze.llm import language, licenses, line_dedup, mixing, near_duplicates, packing, personal_data, quality, sharding, vector_search
from haze.llm.batches import SLICE_BYTES

SCHEMA = "doc_id long, text string, lang string, source string, size string, score string, copies string, n_words string"


def _prose(random_, n, words=400):
    return " ".join(f"w{random_.randrange(words)}" for _ in range(n))


def _odd_texts():
    """Made-up texts: null, empty, blank, short, long, equal, nearly equal and with shared passages."""
    r = random.Random(4)
    base, passage = _prose(r, 120), _prose(r, 70)
    near = base.split()
    near[50] = "changed"
    texts = [None, "", " \n\t ", "one", "one two three", "ONE two three", base, base, base.upper(), " ".join(near), _prose(r, 30_000, 5000)]
    texts += [f"{_prose(r, 60)} {passage}\n{_prose(r, 45)}" for _ in range(4)]
    texts += [
        # Invented contact data and card numbers.
        "mail a.b@x.example.com_c@d.ef, ip 10.0.0.255.1.2.3.4 and 1.2.3.999, é\U0001f600 4111 1111 1111 1111 or 4111-1111-1111-1112",
        "+1 (604) 555-8016 -- +12 3 +4915112345678. DE89 3704 0044 0532 0130 00 call me: 0604 555 80 16, order 0604 555 80 17",
        "same line\nsame line\nx\n" + "a b c d " * 30,
        "before<|endoftext|> after  <|endoftext|>",
    ]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows with columns that bear the names of results."""
    rows = [(i, t, "en" if i % 3 else None, [None, "b", "a", "b"][i % 4], "x", "y", "z", "n") for i, t in enumerate(_odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_personal_data(documents):
    rows = personal_data.find_personal_data(documents).select("text", personal_data.describe_spans(F.col("pii"), personal_data.KINDS[:4]), personal_data.describe_spans(F.col("pii"))).collect()
    for text, found, everything in rows:
        assert found == ",".join(f"{k}:{a}:{b}" for k, a, b in plain.personal_data(text))
    kinds = Counter(s.split(":")[0] for r in rows for s in r[2].split(",") if s)
    assert kinds["iban"] == 1 and kinds["local_phone"] == 1


def test_every_phone_number_of_a_list(spark):
    # Invented phone numbers.
    df = spark.createDataFrame([("Tel: 0604 555 80 16, 0604 555 80 17",), ("Order 0604 555 80 16, 0604 555 80 17",)], "text string")
    assert [r[0] for r in personal_data.find_personal_data(df).select(personal_data.describe_spans(F.col("pii"))).collect()] == ["local_phone:5:19,local_phone:21:35", ""]


def test_secrets(spark):
    # Invented keys and passwords.
    texts = {
        'token = "04d1c9a7e2b85f60"': "secret:9:25",
        "password: hunter2hunter2, api_key=ab12cd34": "secret:10:24,secret:34:42",
        "use ghp_a1b2c3d4e5f6g7h8i9j0k1l2m3n4o5p6 here": "secret:4:40",
        "commit 04d1c9a7e2b85f60 of the token list, password: unknown, token 11111111": "",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = personal_data.find_personal_data(df).select(personal_data.describe_spans(F.col("pii"), ("secret",))).collect()
    assert [r[0] for r in found] == list(texts.values())


def test_accounts_before_words_and_numbers(spark):
    # Account numbers from public examples.
    account = "DE89 3704 0044 0532 0130 00"
    texts = [f"{account}{after}" for after in (" Please pay", " BIC COBADEFF", " 2024", " GB82 WEST 1234 5698 7654 32", "")]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in personal_data.find_personal_data(df).select(personal_data.describe_spans(F.col("pii"), ("iban",))).collect()]
    assert found == ["iban:0:27"] * 3 + ["iban:0:27,iban:28:55", "iban:0:27"]


def test_redaction(spark):
    # An invented address.
    df = personal_data.find_personal_data(spark.createDataFrame([("é me@x.org!",), (None,)], "text string"))
    assert [r[0] for r in df.select(personal_data.redact(F.col("text"), F.col("pii"))).collect()] == ["é [email]!", None]


def test_near_duplicates(documents):
    texts = dict(enumerate(_odd_texts()))
    want = plain.groups(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert got == want
    assert want[7][1] == want[8][1] == want[9][1] == 6


def test_quality_counts(documents):
    rows = quality.judge_quality(documents).collect()
    texts = _odd_texts()
    for r in rows:
        n, chars, symbols, lines, repeated = plain.counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.base_failed and r.kept)


def test_quality_of_a_rare_language(spark):
    r = random.Random(3)
    english = "the of and to in house river stone walks under green light over old small bridge".split()
    greek = "το σπίτι είναι κοντά στο ποτάμι και ο δρόμος περνά από μικρή γέφυρα".split()
    text = lambda some: " ".join(r.choice(some) + str(r.randrange(10)) * (r.random() < 0.02) for _ in range(150))
    rows = [(i, text(english), "en") for i in range(2000)] + [(2000 + i, text(greek), "el") for i in range(12)] + [(3000, text(greek), "xx")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id >= 2000").collect()
    assert all(x.kept for x in judged) and [x.doc_id for x in judged if x.kind_distance is None] == [3000]


def test_distance_of_distributions(spark):
    pairs = [([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]), ([1.0, 0.0, 0.0], [0.0, 0.0, 1.0]), ([0.2, 0.3, 0.5], [0.6, 0.1, 0.3]), ([0.0, 0.0, 0.0], [1.0, 0.0, 0.0])]
    got = spark.createDataFrame(pairs, "p array<double>, q array<double>").select("p", "q", quality.distance(F.col("p"), F.col("q"))).collect()
    entropy = lambda x: -sum(v * math.log2(v) for v in x if v)
    for p, q, found in got:
        if sum(p):
            middle = [(a + b) / 2 for a, b in zip(p, q)]
            assert found == pytest.approx(math.sqrt(max(0, entropy(middle) - (entropy(p) + entropy(q)) / 2)), abs=1e-7)
        else:  # a text without common words
            assert found == pytest.approx(math.sqrt(0.5))


def test_long_texts_and_repeated_ids(spark):
    r = random.Random(14)
    long = _prose(r, 60_000, 5000)  # longer than a slice of a batch
    assert len(long) > SLICE_BYTES
    rows = [(1, long), (2, f"{_prose(r, 40, 5000)} {long}"), (3, "a b c"), (3, "a b c"), (3, _prose(r, 80, 5000))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(df).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups)) == [(1, 1), (2, 1), (3, 3), (3, 3), (3, 3)]
    removed = line_dedup.delete_repeated_blocks(df).select("doc_id", "removed_words").collect()
    assert sorted(map(tuple, removed)) == [(1, 0), (2, 60_000), (3, 0), (3, 0), (3, 0)]


def test_repeated_passages_are_deleted_once(documents):
    texts = _odd_texts()
    got = {r.doc_id: (r.text, r.removed_words) for r in line_dedup.delete_repeated_blocks(documents).collect()}
    assert got[7] == ("", 120) and got[11] == (texts[11], 0)
    for i in (12, 13, 14):
        assert got[i][1] == 70 and len(plain.words(got[i][0])) == 105
    assert all(got[i] == (texts[i], 0) for i in (0, 1, 2, 3, 4, 5, 6, 8, 10, 15, 16, 17))


def test_passages_are_deleted_whichever_document_has_them(spark):
    r = random.Random(6)
    texts = []
    for _ in range(10):
        other = [_prose(r, 80, 5000) for _ in range(6)]
        sentence = _prose(r, 45, 5000)
        passage = f"{_prose(r, 8, 5000)} {sentence} {_prose(r, 7, 5000)}"
        # The sentence alone, the sentence before the whole passage, and the passage again.
        texts += [f"{other[0]} {sentence} {other[1]}", f"{other[2]} {sentence} {other[3]} {passage}", f"{other[4]} {passage} {other[5]}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.removed_words for r in line_dedup.delete_repeated_blocks(df).collect()}
    assert got == {i: 60 if i % 3 == 2 else 0 for i in range(30)}


def test_common_passages_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMON_HOLDERS", 20)
    r = random.Random(7)
    common, rare = _prose(r, 90, 5000), _prose(r, 60, 5000)
    texts = [f"{_prose(r, 20, 5000)} {common} {_prose(r, 20, 5000)} {rare if i % 10 == 5 else ''}" for i in range(60)]
    rows = [*enumerate(texts, 3), (40, texts[37]), (None, texts[5])]  # a repeated id and a null one
    got = line_dedup.delete_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for x in got:
        i = None if x.doc_id is None else x.doc_id - 3
        assert x.removed_words == (0 if i is None else 90 * (i > 0) + 60 * (i > 5 and i % 10 == 5))


def test_repeated_passages_equal_brute_force(spark):
    r = random.Random(12)
    pool = [_prose(r, n, 5000) for n in (30, 49, 50, 51, 64, 90, 200)]
    pieces = lambda: [r.choice(pool) if r.random() < 0.5 else _prose(r, r.randrange(1, 60), 5000) for _ in range(r.randrange(8))]
    texts = {3 * i + 1: r.choice([" ", "\n", " \t "]).join(pieces()) for i in range(120)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {x.doc_id: plain.words(x.text) for x in line_dedup.delete_repeated_blocks(df).collect()}
    assert got == plain.without_repeated_runs(texts)


def test_mix_targets():
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 50.0, "b": 100.0, None: 150.0}
    assert mixing.source_targets({"a": 1000, "b": 10}) == {"a": 980.0, "b": 30.0}
    assert mixing.source_targets({}) == {}


def test_mix_takes_what_sources_owe(spark):
    rows = [(i, "w " * (5 + i % 7), "ab"[i % 20 == 0]) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.max("target"), F.max("copies")).collect()
    assert all(abs(taken - target) <= 11 and copies <= 3 for _, taken, target, copies in mixed)
    assert sorted(mixing.mix_sources(df).collect()) == sorted(mixing.mix_sources(df).collect())


def test_mix_equals_brute_force(spark):
    r = random.Random(13)
    rows = [(i, "w " * r.randrange(1, 90), r.choice(["a", "a", "a", "b", "c", None])) for i in range(300)]
    rows += [(300, "w " * 4000, "b"), (301, "w", "rare")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df).withColumn("turn", F.xxhash64(F.lit(0), "doc_id")).collect()
    want = plain.mixed_copies([(x.doc_id, x.source, x.size, x.turn) for x in mixed], {x.source: x.target for x in mixed})
    assert {x.doc_id: x.copies for x in mixed} == {i: want[i] for i, _, _ in rows}


def test_shards_have_equal_bytes(spark):
    r = random.Random(2)
    rows = [(i, r.randrange(1, 500), float(i % 5), r.choice([None, 1.0, 2.5])) for i in range(3000)]
    rows += [(i, 77, 1.0, 1.0) for i in range(3000, 4500)]  # a third of all rows alike
    df = spark.createDataFrame(rows, "doc_id long, size long, a double, b double")
    size, slots = Counter(), defaultdict(list)
    for x in sharding.split_into_shards(df, ["a", "b"], "size", ["doc_id"], 5).collect():
        size[x["shard"]] += x["size"]
        slots[x["shard"]].append(x["slot"])
    assert sorted(size) == [0, 1, 2, 3, 4] and max(size.values()) - min(size.values()) < 2500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nearest_vectors_equal_brute_force(spark):
    r = random.Random(8)
    vectors = {i: [r.gauss(0, 1 + i % 3) for _ in range(12)] for i in range(400)} | {i: [0.5] * 12 for i in range(400, 600)}
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [1.0, 2.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = vector_search.search(vector_search.whole_vectors(df, 1024), F.col("vec_id") % 50 == 0, 7).collect()
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors.items()}
    want = []
    for q in range(0, 600, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == want


def test_nearest_vectors_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    r = random.Random(9)
    vectors = [(i, [r.gauss(0, 0.1 + i % 7) for _ in range(6)]) for i in range(500)]
    whole = [[int(1024 * x // 1) for x in v] for _, v in vectors]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = vector_search.search(vector_search.whole_vectors(df, 1024), F.col("vec_id") % 5 == 0, 3).collect()
    want = []
    for q in range(0, 500, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)[:3]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == want


def test_license_notices(spark):
    texts = [
        "Some words.\nLicensed under the Apache License, Version 2.0.\nMore words",
        "It is licensed under CC BY-NC 4.0 and was released under the MIT license!",
        "Licensed under the Apache License, Version 1.1",
        "The licensed driver came home",
        "", None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.license, texts[r.doc_id][r.start : r.end]) for r in licenses.find_licenses(df).orderBy("doc_id", "start").collect()]
    assert got == [
        (0, "Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        (1, "CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
        (1, "MIT", "released under the MIT license"),
    ]


def test_every_notice_of_a_list():
    templates = tuple((name, text) for name, texts in licenses.NOTICES.items() for text in texts)
    notices = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
    }
    text = ". ".join(notices)
    assert [(text[a:b], name) for a, b, name, *_ in licenses.notices_in(text, templates)] == list(notices.items())


@pytest.mark.parametrize("text, name", [
    ("This program is licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ("Licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "AGPL-3.0"),
    ("Distributed under the ISC license", "ISC"),
    ("Released under CC0 1.0", "CC0-1.0"),
    ("Licensed under the 3-Clause BSD License", "BSD-3-Clause"),
])
def test_usual_notices(text, name):
    templates = tuple((name, text) for name, texts in licenses.NOTICES.items() for text in texts)
    assert [found[2] for found in licenses.notices_in(text, templates)] == [name]


def test_languages_of_held_out_documents(spark, sf01):
    df = spark.read.parquet(f"{sf01}/documents.parquet")
    out = language.held_out()
    rows = language.predict_language(df.where(out), language.learn_languages(df.where(~out))).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_languages_of_odd_documents(documents):
    rows = language.predict_language(documents, language.learn_languages(documents)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["und", "und", "und", "en"] and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language.predict_language(documents, None).collect()} == {"und"}


def test_packing_keeps_every_token(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    rows = packing.pack_sequences(packing.cut_pieces(documents)).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(_odd_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        at = 0
        for r in (r for r in rows if r.doc_id == i):
            raw = b"".join(x.to_bytes(4, "little") for x in ids[at : at + r.length])
            assert r.start == at and r.ids_crc32 == zlib.crc32(raw) and (r.piece == 0 or r.length == packing.LENGTH)
            at += r.length
        assert at == len(ids)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.LENGTH
    assert len(places) <= sum(r.length for r in rows) // packing.LENGTH + 2


def test_empty_tables(documents):
    none = documents.limit(0)
    net = language.learn_languages(documents)
    results = [
        personal_data.find_personal_data(none),
        near_duplicates.near_duplicate_groups(none),
        quality.judge_quality(none),
        line_dedup.delete_repeated_blocks(none),
        mixing.mix_sources(none),
        licenses.find_licenses(none),
        language.predict_language(none, net),
        packing.pack_sequences(packing.cut_pieces(none)),
        sharding.split_into_shards(none.select("doc_id", F.lit(1).alias("bytes")), ["bytes"], "bytes", ["doc_id"], 3),
        vector_search.search(vector_search.whole_vectors(none.select("doc_id", F.array(F.lit(1.0)).alias("v")), 8, "doc_id", "v"), F.lit(True), 3),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert language.learn_languages(none) is None
