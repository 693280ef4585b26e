"""Column expressions that make spellings of the same text comparable."""

from __future__ import annotations

import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.functions.columns import SPACE_CLASS

LAST_LETTER_PLANE = 0x2FFFF


@cache
def accented_letters() -> tuple[str, str]:
    """All letters that Unicode composes of a base letter and marks, and their base letters."""
    pairs = []
    for letter in map(chr, range(0x80, LAST_LETTER_PLANE)):
        parts = unicodedata.normalize("NFD", letter)
        if len(parts) > 1 and unicodedata.category(letter).startswith("L"):
            base = [p for p in parts if not unicodedata.category(p).startswith("M")]
            if len(base) == 1:
                pairs.append((letter, base[0]))
    return "".join(letter for letter, _ in pairs), "".join(base for _, base in pairs)


def without_accents(text: Column) -> Column:
    """The text without combining marks, whether they are composed with their letters or not."""
    return F.regexp_replace(F.translate(text, *accented_letters()), r"\p{M}+", "")


def single_spaced(text: Column) -> Column:
    """The text with one plain space for each run of white space and none at its ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE_CLASS}+", " "))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """The text with marks composed with their letters (NFC), which Spark has no function for."""
    return text.str.normalize("NFC")
