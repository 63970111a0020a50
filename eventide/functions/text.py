"""Tokenising lines with the split rules of the word-count jobs.

Lines are split the way a JVM `String.split(regex)` does it: a separator at
the start yields a leading empty token, separators at the end yield nothing,
an empty line yields one empty token and a blank-only line yields none.
Spark's `split` keeps trailing empty tokens, so trailing separators are
removed first.  Everything stays a built-in expression (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as a Java character class: space, tab, line feed,
# carriage return, form feed and vertical tab.  No-break space (U+00A0) and
# ideographic space (U+3000) are deliberately not separators.
ASCII_WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: str | Column, sep_regex: str, sep_chars: str) -> Column:
    """Split like a JVM `String.split(sep_regex)`.

    Trailing empty pieces are dropped, so a text made only of separators gives
    an empty array, while an empty text gives one empty piece.  `sep_chars`
    lists the characters that a separator consists of; trimming them takes time
    in proportion to the text, whatever runs of separators it holds.
    """
    text = _col(text)
    stripped = F.rtrim(text, F.lit(sep_chars))
    return (F.when((stripped == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_regex, -1)))


def split_tokens(line: str | Column) -> Column:
    """Tokens separated by runs of ASCII whitespace."""
    return java_split(line, ASCII_WS_CLASS + "+", " \t\n\r\f\x0b")


def split_single_space(line: str | Column) -> Column:
    """Tokens split on each single U+0020; doubled spaces give empty words."""
    return java_split(line, " ", " ")


def split_fields(text: str | Column, sep: str = ",") -> Column:
    """Fields split on each literal `sep`, trailing empty fields dropped."""
    return java_split(text, "\\" + sep, sep)
