"""Text cleaning and comparison keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a CSV reader takes for "missing" by default: the pandas read_csv
# NA token list. A field equal to one of them, exactly, counts as empty.
NULL_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F. Java regex syntax, Unicode classes.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_TRIM_WS = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+\z"
BLANK_PATTERN = rf"(?U)^{WS_CLASS}*\z"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    ``body`` receives a lambda variable bound to the value, so an expensive
    expression (a regular expression, say) used many times in ``body`` is
    still computed once. Plain Column reuse would copy the expression into
    every place it is used.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(c, _TRIM_WS, "")


def empty_to_null(c: Column) -> Column:
    """The empty string becomes NULL; every other value is kept."""
    return F.nullif(c, F.lit(""))


def fill_missing(c: Column) -> Column:
    """NULL or an exact NA token becomes ''; other values are kept as sent."""
    return F.when(c.isNull() | c.isin(NULL_TOKENS), F.lit("")).otherwise(c)


def default_region(c: Column) -> Column:
    """Region after token filling, with an empty region named ``Unknown``."""
    filled = fill_missing(c)
    return F.when(filled == "", F.lit("Unknown")).otherwise(filled)


def _accent_table() -> tuple[str, str]:
    """Precomposed letters of any script and the plain letter each decomposes to.

    Built by rule from Unicode canonical decomposition, so that one
    ``translate`` removes accents without leaving the JVM. Only combining
    accents count: vowel signs are letters in their scripts.
    """
    src, dst = [], []
    blocks = [(0x00C0, 0x0600), (0x1E00, 0x2000)]
    for lo, hi in blocks:
        for cp in range(lo, hi):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            base = parts[0]
            if (
                len(parts) > 1
                and base.isalpha()
                and all("\u0300" <= p <= "\u036f" for p in parts[1:])
            ):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def fold_key(c: Column) -> Column:
    """Comparison key that ignores case, accents and trailing spaces.

    Two values are the same key when they match after removing accents,
    lower-casing and dropping trailing spaces; leading spaces still count and
    NULL stays NULL, a group of its own. A plain string, so groups and joins
    on it hash like any other string column.
    """
    plain = F.regexp_replace(F.translate(c, _ACCENTED, _PLAIN), r"[\u0300-\u036F]+", "")
    return F.rtrim(F.lower(plain))
