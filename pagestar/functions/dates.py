"""Parsing release-date text with strptime-style formats, natively in Spark.

Rules (those of Python's strptime for these directives):
  %B full English month name, %b its first three letters, case-insensitive;
  %d a day of one or two digits; %Y four digits; %y two digits, 69-99 meaning
  19xx and 00-68 meaning 20xx; each space matches one or more white-space
  characters; other characters match literally; nothing may precede or
  follow; impossible dates such as February 30 give NULL.

Spark's datetime parser already matches month names case-insensitively,
takes only full names for MMMM, and rejects trailing text and impossible
dates.  Three rules are added around it: white-space runs are collapsed to one
space first (Spark wants the format's single space), the number of digits is checked (Spark reads more),
and two-digit years of
69-99 are moved from 20xx to 19xx (Spark reads yy as 2000-2099).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagestar.functions.text import WHITESPACE_CLASS

# strptime directive -> Spark datetime pattern letters.
_DIRECTIVES = {"B": "MMMM", "b": "MMM", "d": "d", "Y": "yyyy", "y": "yy"}


def spark_pattern(fmt: str) -> str:
    """The Spark datetime pattern of a strptime format (spaces kept single)."""
    out, i = [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            if fmt[i + 1] not in _DIRECTIVES:
                raise ValueError(f"unsupported directive %{fmt[i + 1]} in {fmt!r}")
            out.append(_DIRECTIVES[fmt[i + 1]])
            i += 2
        elif ch.isspace():
            out.append(" ")
            while i < len(fmt) and fmt[i].isspace():
                i += 1
        elif ch.isalpha() or ch == "'":
            out.append("'" + ch.replace("'", "''") + "'")
            i += 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def _written_form(fmt: str) -> str:
    """A regular expression for the digits and letters that a strptime format reads."""
    forms = {"%B": r"\p{L}+", "%b": r"\p{L}+", "%d": "[0-9]{1,2}", "%Y": "[0-9]{4}", "%y": "[0-9]{2}"}
    parts = re.findall(r"%[A-Za-z]|\s+|.", fmt)
    return "^" + "".join(forms.get(part) or (" " if part.isspace() else re.escape(part)) for part in parts) + "$"


def parse_with_format(text: Column, fmt: str) -> Column:
    """DATE parsed from text with one strptime format, NULL when it does not match."""
    single = F.regexp_replace(text, WHITESPACE_CLASS + "+", " ")
    parsed = F.when(single.rlike(_written_form(fmt)), F.try_to_date(single, spark_pattern(fmt)))
    if "%y" in fmt:
        parsed = F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)
    return parsed


def parse_date(text: Column, fmt: Column, formats: Iterable[str]) -> Column:
    """DATE parsed with the per-row format column, for the given set of formats.

    `formats` lists every value the format column can take (the distinct
    date formats of the site catalog); any other format gives NULL.
    """
    expr = None
    for f in sorted(set(formats)):
        branch = parse_with_format(text, f)
        expr = F.when(fmt == f, branch) if expr is None else expr.when(fmt == f, branch)
    return expr if expr is not None else F.lit(None).cast("date")
