"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers, bank accounts, secrets.

Regular expressions propose spans, checksums confirm card numbers (Luhn) and
bank accounts (mod 97), and words nearby decide on numbers and keys whose form
alone says little.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match starts where a run starts or the last match ended, so long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the length of their account numbers, which tells where one ends.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())
IBAN = rf"(?<![A-Za-z0-9])(?:{_ACCOUNTS})(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\)\x20?|0)[0-9](?:[\x20./-]?[0-9]){5,11}+(?![0-9A-Za-z])"
#: A password or key: one run of characters with a digit.
SECRET = r"(?<![A-Za-z0-9+/_.~-])(?=[A-Za-z+/_.~-]*+[0-9])[A-Za-z0-9+/_.~-]{8,}+={0,2}"
#: What gives a value its meaning as a secret right before it, and forms of keys that need no such word.
SECRET_WORDS = r"(?i)(?:token|secret|passw(?:or)?d|pwd|passphrase|credentials?|(?:api|access|private|auth)[\x20_-]?key)[\"']?\x20?(?:=|:|=>|:=|is)\x20?[\"']?"
KEY_FORMS = r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsru]_[A-Za-z0-9]{30}|xox[abprs]-[0-9]"
LEAST_VARIETY = 6
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IP_IN_RANGE = rf"^0*{_BYTE}(?:\.0*{_BYTE}){{3}}$"
#: Words that speak for a number after them, and words that speak against it.
PHONE_WORDS = r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|mobil|tél|téléphone|teléfono)\b"
OTHER_WORDS = r"(?i)\b(?:order|invoice|isbn|issn|version|article|serial|page|doi)\b"
CONTEXT_CHARS, LEAST_SCORE = 40, 0.5
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "secret")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def _luhn(match: Column) -> Column:
    """Digits from the right, every second one doubled, add up to a multiple of ten."""
    def value(digit, i):
        doubled = digit.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(_characters(F.reverse(_digits(match))), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _mod_97(match: Column) -> Column:
    """The account with its first four characters moved to the end, A = 10 to Z = 35, leaves 1."""
    bare = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))

    def step(rest, character):
        code = F.ascii(character)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(_characters(moved), F.lit(0), step) == 1


def _digit_count(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


def _context_score(before: Column) -> Column:
    """0.3 for the form alone, more after a word for phones, less after one for other numbers."""
    return F.lit(0.3) + F.when(before.rlike(PHONE_WORDS), 0.5).otherwise(0.0) - F.when(before.rlike(OTHER_WORDS), 0.4).otherwise(0.0)


def _secret(match: Column, before: Column) -> Column:
    """A known form of key, or a value of various characters that is given to a telling word."""
    various = F.array_size(F.array_distinct(F.split(match, ""))) >= LEAST_VARIETY
    return match.rlike(f"^(?:{KEY_FORMS})") | (before.rlike(f"{SECRET_WORDS}$") & match.rlike("[A-Za-z]") & various)


def _spans(text: Column, kind: str, pattern: str, possible: Column, confirm) -> Column:
    """Spans of the matches of ``pattern`` that ``confirm(match, forty characters before it)`` accepts.

    The pieces between the matches give their positions.
    """
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(state, pair):
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        found = F.when(confirm(pair["match"], last(state["before"], pair["piece"])), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), last(state["before"], pair["piece"], pair["match"]).alias("before"), found.alias("spans"))

    pairs = F.filter(F.arrays_zip(pieces.alias("piece"), matches.alias("match")), lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("spans"))
    return F.when(possible, F.aggregate(pairs, start, step, lambda state: state["spans"])).otherwise(none)


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``pii``: spans ``start, rank, end`` in code points, by start and kind.

    ``rank`` is the kind's place in ``KINDS``.  The first four kinds are
    found by form and checksum alone.  ``iban`` needs its check digits, and
    ``local_phone`` (a number without country code) a telling word in the forty
    characters before it, and ``secret`` one right before it unless its form tells.  A null or empty text has no spans.  Spans of one
    kind never overlap.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digit = text.rlike("[0-9]")
    always = F.lit(True)
    found = {
        "email": (EMAIL, F.contains(text, F.lit("@")), lambda m, _: always),
        "ip": (IP, digit, lambda m, _: m.rlike(_IP_IN_RANGE)),
        "card": (CARD, digit, lambda m, _: _digit_count(m, 14, 19) & _luhn(m)),
        "phone": (PHONE, F.contains(text, F.lit("+")), lambda m, _: _digit_count(m, 10, 15)),
        "iban": (IBAN, digit, lambda m, _: _mod_97(m)),
        "local_phone": (LOCAL_PHONE, digit, lambda m, before: _context_score(before) >= LEAST_SCORE),
        "secret": (SECRET, text.rlike(f"{SECRET_WORDS}|{KEY_FORMS}"), _secret),
    }
    named = {f"__{kind}": _spans(text, kind, *rule) for kind, rule in found.items()}
    return documents.withColumns(named).withColumn("pii", F.sort_array(F.concat(*named))).drop(*named)


def describe_spans(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, joined by commas."""
    wanted = F.filter(spans, lambda s: s["rank"].isin([KINDS.index(k) for k in kinds]))
    name = lambda rank: reduce(lambda other, k: F.when(rank == KINDS.index(k), k).otherwise(other), kinds[1:], F.lit(kinds[0]))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", name(s["rank"]), s["start"], s["end"])), ",")


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first stays."""
    def step(state, span):
        name = reduce(lambda other, k: F.when(span["rank"] == KINDS.index(k), f"[{k}]").otherwise(other), KINDS, F.lit(""))
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        moved = F.struct(span["end"].alias("at"), F.concat(state["out"], gap, name).alias("out"))
        return F.when(span["start"] >= state["at"], moved).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
