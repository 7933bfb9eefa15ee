"""Document quality by plain counts and by divergence from a language's usual make-up.

Every text is reduced to two histograms: kinds of characters, and common words.
The mean histogram of each language over the whole table is its reference.  A
text far from all references, by Jensen-Shannon distance, is not prose in any of
these languages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.llm.text import has_word, words
from haze.session import materialize

#: Runs of one kind of character, taken out of the text one after another; what
#: remains is the last kind.
CHARACTER_KINDS = {
    "lower": r"[a-z]+",
    "space": r"[\x20\x09-\x0D]+",
    "accented": r"[\p{L}&&[^\p{Lu}]]+",
    "upper": r"\p{Lu}+",
    "digit": r"[0-9]+",
    "stop": r"[.,;:'\x22()?-]+",
}
COMMON_WORDS = ("the", "of", "and", "to", "in", "de", "la", "que", "el", "les", "der", "die", "und")
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: A distance says something from so many characters and words on.
LEAST_CHARS, LEAST_WORDS_FOR_COMMON = 200, 100
MOST_KIND_DISTANCE, MOST_COMMON_DISTANCE = 0.27, 0.7
#: A language has a reference from so many usable documents on, however many others there are.
LEAST_DOCUMENTS = 10
BINS = {"kinds": len(CHARACTER_KINDS) + 1, "common": len(COMMON_WORDS)}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with word, symbol, repeated-line and repeated-word counts and both histograms."""
    documents = documents.drop(*COUNTS, *BINS)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    staged = documents.withColumns({"__words": words(text), "__lines": lines, "__length": F.length(text), "__rest_lower": F.regexp_replace(text, CHARACTER_KINDS["lower"], "")})
    before = "__rest_lower"
    for kind, pattern in list(CHARACTER_KINDS.items())[1:]:
        staged = staged.withColumn(f"__rest_{kind}", F.regexp_replace(before, pattern, ""))
        before = f"__rest_{kind}"
    rests = [F.col("__length"), *[F.length(f"__rest_{kind}") for kind in CHARACTER_KINDS]]
    kinds = F.array(*[a - b for a, b in zip(rests, rests[1:])], rests[-1])
    # Windows of three words, ordered so that equal ones meet.
    windows = F.transform(
        F.slice("__words", 1, F.greatest(F.size("__words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)).alias("h"), i.alias("i")),
    )
    common = F.filter("__words", lambda w: F.lower(w).isin(*COMMON_WORDS))
    staged = staged.withColumns({"__kinds": kinds, "__windows": F.sort_array(windows), "__common": F.transform(common, F.lower)})
    equal = lambda w, i: F.coalesce(w["h"] == F.get("__windows", i)["h"], F.lit(False))
    repeated = F.filter("__windows", lambda w, i: equal(w, i - 1) | equal(w, i + 1))
    staged = staged.withColumn("__at", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    covered = F.transform("__at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("__at", i + 1), at + 3) - at))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.col("__length") - F.element_at("__kinds", 2),
        "n_symbols": F.length("__rest_space") - F.length(F.translate("__rest_space", SYMBOLS, "")),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda total, n: total + n),
    }
    times = lambda word: F.size(F.filter("__common", lambda w: w == word))
    histograms = {
        "kinds": F.col("__kinds"),
        "common": F.array(*map(times, COMMON_WORDS)),
    }
    done = staged.withColumns({k: v.cast("long") for k, v in counts.items()} | histograms)
    done = done.withColumns({k: _shares(F.col(k)) for k in histograms})
    return done.select(*documents.columns, *counts, *histograms)


def fails_counts() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _shares(histogram: Column) -> Column:
    """Each bin's part of the whole, 0 in an empty histogram."""
    total = F.aggregate(histogram, F.lit(0), lambda a, b: a + b)
    return F.transform(histogram, lambda n: n / F.greatest(total, F.lit(1)))


def distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two distributions over the same bins."""
    def part(p, q):
        own = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return own(p) + own(q)

    parts = F.zip_with(shares, reference, part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def language_references(counted: DataFrame, lang_col: str = "lang") -> list[dict]:
    """Mean shares of every bin for each language, over documents that pass the counts."""
    usable = counted.where(~fails_counts() & F.col(lang_col).isNotNull() & (F.col("n_words") >= LEAST_WORDS_FOR_COMMON))
    bins = {f"{h}_{i}": F.avg(F.get(h, F.lit(i))) for h, n in BINS.items() for i in range(n)}
    means = usable.groupBy(lang_col).agg(F.count(F.lit(1)).alias("n"), *[v.alias(k) for k, v in bins.items()])
    rows = means.where(F.col("n") >= LEAST_DOCUMENTS).collect()
    return [{"lang": r[lang_col]} | {h: [r[k] for k in bins if k.startswith(h)] for h in BINS} for r in rows]


def judge_quality(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``documents`` with counts, ``kind_distance, common_distance, base_failed, kept``.

    A document fails by its counts, or by its distance to the nearest language
    reference.  A distance is null, and says nothing, for texts too short for it
    and where the text's own language has no reference.  Null and blank texts have
    no words and fail.  Columns of these names are replaced.
    """
    counted = materialize(with_counts(documents, text_col).drop(text_col), "counts")
    references = language_references(counted, lang_col)
    # Without common words a reference is near any text that has none, so it speaks for its own language only.
    usual = lambda r, h: F.lit(h == "kinds" or sum(r["common"]) >= 0.5)
    known = F.array(*[F.struct(F.lit(r["lang"]).alias("lang"), *[F.struct(F.array(*map(F.lit, r[h])).alias("shares"), usual(r, h).alias("usual")).alias(h) for h in BINS]) for r in references])
    own = lambda r: F.col(lang_col).isNull() | (r["lang"] == F.col(lang_col))
    fitting = lambda h: F.filter(known, lambda r: own(r) | r[h]["usual"])
    nearest = lambda h: F.when(F.exists(known, own), F.array_min(F.transform(fitting(h), lambda r: distance(F.col(h), r[h]["shares"]))))
    none = F.lit(None).cast("double")
    kind = F.when(F.col("word_chars") >= LEAST_CHARS, nearest("kinds")) if references else none
    common = F.when(F.col("n_words") >= LEAST_WORDS_FOR_COMMON, nearest("common")) if references else none
    judged = counted.withColumns({"kind_distance": kind, "common_distance": common, "base_failed": fails_counts()})
    kept = ~F.col("base_failed") & ~F.coalesce(F.col("kind_distance") > MOST_KIND_DISTANCE, F.lit(False)) & ~F.coalesce(F.col("common_distance") > MOST_COMMON_DISTANCE, F.lit(False))
    return judged.withColumn("kept", kept).drop(*BINS)
