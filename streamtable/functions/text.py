"""Text statistics as Spark expressions.

Three tokenisers coexist on purpose:

* :func:`words_trimmed` collapses separators, strips the ends, then counts;
* :func:`words_untrimmed` collapses separators and counts without stripping,
  so leading and trailing separators add empty pieces;
* :func:`split_words` splits on the single space and keeps every piece.

NULL text gives NULL (or no rows for :func:`split_words`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separators that :func:`words_trimmed` and :func:`words_untrimmed` collapse:
#: space, comma, full stop, newline and tab.
SEPARATOR_RUN = r"[ ,.\n\t]+"
#: Characters up to U+0020, stripped from both ends as Java's ``String.trim`` does.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
#: The lower-case ASCII vowels counted by :func:`distinct_vowels`.
VOWELS = "[aeiou]"


def _null_safe(text: Column, value: Column) -> Column:
    return F.when(text.isNotNull(), value)


def collapse_separators(text: Column) -> Column:
    return F.regexp_replace(text, SEPARATOR_RUN, " ")


def words_trimmed(text: Column) -> Column:
    """Pieces after collapsing separators and stripping the ends; empty text gives 1."""
    stripped = F.regexp_replace(collapse_separators(text), EDGE_CONTROL, "")
    return _null_safe(text, F.size(F.split(stripped, " ", -1)))


def words_untrimmed(text: Column) -> Column:
    """Pieces after collapsing separators, empty edge pieces included."""
    return _null_safe(text, F.size(F.split(collapse_separators(text), " ", -1)))


def digits_number(text: Column) -> Column:
    """All ASCII digits joined and read as a double; 0 when there are none.

    ``-3.5`` gives 35.0.  Other scripts' digits and signs are ignored.
    """
    digits = F.regexp_replace(text, "[^0-9]", "")
    return _null_safe(text, F.when(digits == "", F.lit(0.0)).otherwise(digits.cast("double")))


def distinct_vowels(text: Column) -> Column:
    """How many distinct lower-case ASCII vowels occur, 0 to 5."""
    return _null_safe(text, F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(VOWELS), 0))))


def split_words(text: Column) -> Column:
    """Pieces of ``text`` split on the single space, empty pieces included."""
    return F.split(text, " ", -1)
