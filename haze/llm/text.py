"""Column expressions over the words of a text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def has_word(text: Column) -> Column:
    return F.length(F.btrim(text, F.lit(WHITE_SPACE))) > 0


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
