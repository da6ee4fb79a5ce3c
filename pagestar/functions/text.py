"""Column functions for cleaning extracted text.

Every function maps Columns to a Column and stays inside Spark's generated
code: no Python runs per row.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: every code point for which
# str.isspace() is true (29 characters).  Spark's trim() only removes the
# ASCII space, so the set is spelled out for btrim().
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Regex class matching one of those characters, for rlike / regexp_* patterns.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"

# Tokens that the staging CSV format reads as a missing value (the default
# NA list of pandas.read_csv), compared exactly and case-sensitively.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values that stand for "unknown" in extracted records.
PLACEHOLDERS = ("Any", "Unknown", "TBA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends, as Python's str.strip()."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def remove_newlines(c: Column | str) -> Column:
    """Delete every line feed without putting anything in its place."""
    return F.replace(_col(c), F.lit("\n"), F.lit(""))


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """NULL when the value is exactly one of the staging null tokens."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def default_if_empty(c: Column | str, default: str) -> Column:
    """Replace the empty string by a default; NULL stays NULL."""
    c = _col(c)
    return F.when(c == "", F.lit(default)).otherwise(c)


def nth_token(c: Column | str, n: int, sep: str = " ") -> Column:
    """The n-th (0-based) piece of the value split on a literal separator.

    Runs of the separator give empty pieces, as str.split(sep) does; a
    missing piece gives NULL.
    """
    pieces = F.split(_col(c), quote_literal(sep), -1)
    return F.get(pieces, n)


def cut_before(c: Column | str, delim: str = "(") -> Column:
    """Text before the first delimiter, unstripped; the whole value if absent."""
    return F.substring_index(_col(c), delim, 1)


def cut_after_year(c: Column | str) -> Column:
    """Keep the text through the five characters after the first comma.

    'April 26, 2023Version 1.1' gives 'April 26, 2023'.  A value without a
    comma gives NULL.
    """
    c = _col(c)
    p = F.instr(c, ",")
    return F.when(p > 0, F.substring(c, F.lit(1), p + 5))


def halve_doubled(c: Column | str) -> Column:
    """First len // 2 + 1 characters, stripped: 'Red Fox Red Fox' -> 'Red Fox'."""
    c = _col(c)
    return strip(F.substring(c, F.lit(1), F.floor(F.length(c) / 2).cast("int") + 1))


def page_url(base: Column | str, name: Column | str, replace_and: Column | bool = False) -> Column:
    """Page URL as the crawler requests it: base + name with spaces as '_'.

    With replace_and, every 'and' becomes '%26' afterwards, even inside a
    word ('Sandy and Bo' -> 'S%26y_%26_Bo').
    """
    path = F.replace(_col(name), F.lit(" "), F.lit("_"))
    if isinstance(replace_and, bool):
        if replace_and:
            path = F.replace(path, F.lit("and"), F.lit("%26"))
    else:
        path = F.when(replace_and, F.replace(path, F.lit("and"), F.lit("%26"))).otherwise(path)
    return F.concat(_col(base), path)


def quote_literal(literal: str) -> str:
    """Java regex matching the literal text."""
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in literal)
