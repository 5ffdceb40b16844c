"""Text expressions: words, lengths, greetings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, carriage return, form feed and
# vertical tab.  Every other character, punctuation included, belongs to a word.
WORD_SEPARATORS = r"[ \t\n\r\f\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; null for null text, [] for blank."""
    return F.array_remove(F.split(_col(text), WORD_SEPARATORS), "")


def word_count(text: Column | str) -> Column:
    """Number of words as INT; null for null text."""
    text = _col(text)
    return F.when(text.isNotNull(), F.size(words(text)).cast("int"))


def code_point_length(text: Column | str) -> Column:
    """Length in Unicode code points (an emoji or a combining mark counts 1)."""
    return F.char_length(_col(text)).cast("int")


def greeting(name: Column | str, prefix: str = "Hello, ", suffix: str = "!") -> Column:
    """``prefix + name + suffix``; a null name stays null."""
    return F.concat(F.lit(prefix), _col(name), F.lit(suffix))
