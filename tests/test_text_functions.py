"""Text statistics on the edge cases of the three tokenisers."""

import pytest
from pyspark.sql import functions as F

from streamtable.functions import text as X
from streamtable.operators.decode import INTEGER_TEXT

# (text, words_trimmed, words_untrimmed, digits, vowels)
CASES = [
    ("", 1, 1, 0.0, 0),
    ("...", 1, 2, 0.0, 0),
    ("one, two.", 2, 3, 0.0, 2),
    (" a  b ", 2, 4, 0.0, 1),
    ("a\tb\nc", 3, 3, 0.0, 1),
    ("a;b", 1, 1, 0.0, 1),
    ("a \r", 1, 2, 0.0, 1),
    ("a1b22", 1, 1, 122.0, 1),
    ("-3.5", 2, 2, 35.0, 0),
    ("AEIOU áe", 2, 2, 0.0, 1),
    ("murcielago", 1, 1, 0.0, 5),
    ("٣ Arabic-Indic digits are not ASCII 7", 7, 7, 7.0, 4),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def stats(spark):
    df = spark.createDataFrame([(t,) for t, *_ in CASES], "t string")
    t = F.col("t")
    rows = df.select("t", X.words_trimmed(t), X.words_untrimmed(t), X.digits_number(t),
                     X.distinct_vowels(t)).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0]) for c in CASES])
def test_tokenisers(stats, case):
    text, *expected = case
    assert stats[text] == tuple(expected)


def test_split_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(" a  b ",), ("",)], "t string")
    got = [r[0] for r in df.select(X.split_words(F.col("t"))).collect()]
    assert got == [["", "a", "", "b", ""], [""]]


def test_many_digits_sum_as_double(spark):
    df = spark.createDataFrame([("9" * 40,), ("x",)], "t string")
    (total,) = df.select(F.sum(X.digits_number(F.col("t")))).first()
    assert total == pytest.approx(float("9" * 40), rel=1e-12)


def test_only_the_very_end_counts_as_the_end(spark):
    row = spark.createDataFrame([("a \x85", "12\n")], "text string, number string").select(
        X.words_trimmed(F.col("text")).alias("n"), F.col("number").rlike(INTEGER_TEXT).alias("fits")).first()
    assert (row.n, row.fits) == (2, False)
