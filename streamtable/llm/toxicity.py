"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters, digits and signs that stand for
letters become one common form.  An Aho-Corasick automaton then finds all terms
of the lexicon in one pass.  Terms inside an exception phrase do not count.
The summed weights are divided by a slowly growing function of the text's
length and turned into a probability.  Term weights and the final curve are
learned from labelled documents.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.llm.tables import add_columns, pieces, stored

#: Characters written for a Latin letter, by that letter.  Letters that share a
#: stand-in (``1`` for both i and l) fold to the same one.
STAND_INS = {
    "a": "4аαàáâãäå", "b": "8", "c": "сçϲ", "e": "3еéèêëε", "i": "1lіιíìîï", "j": "ј", "k": "кκ", "n": "ñ",
    "o": "0оοóòôõö", "p": "рρ", "s": "5ѕ", "t": "7тτ", "u": "υúùûü", "v": "ν", "x": "хχ", "y": "уýÿγ",
}
#: Signs stand for letters only as a single sign before a letter or digit.
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i", "+": "t"}
SIGN = re.compile(r"(?<![@$!|+])[@$!|+](?=[^\W_])")
FOLD = {ord(c): letter for letter, others in STAND_INS.items() for c in others}
FOLD |= {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width letters
FOLD[0xFF4C] = "i"

WORD = re.compile(r"[^\W_]+")

#: Harmless phrases around words that often insult.
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "trash bag", "clown fish", "pond scum", "white trash bag",
              "sore loser rule", "stupid simple")

SCORES = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]


def fold(text: str) -> str:
    """``text`` in lower case with stand-ins replaced by the letters they stand for."""
    return SIGN.sub(lambda m: SIGNS[m[0]], text.lower()).translate(FOLD)


@dataclass
class Lexicon:
    """Folded terms with weights, exception phrases, and the final curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in map(fold, self.exceptions):
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found

    def probability(self, value: float) -> float:
        z = self.slope * value + self.offset
        return 1 / (1 + math.exp(-min(max(z, -500), 500)))


def evidence(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Weights of all whole terms outside exception phrases, normalised by length."""
    if not text:
        return 0.0
    low = fold(text)
    terms, excepted = [], []
    for last, (size, weight) in automaton.iter(low):
        start, end = last - size + 1, last + 1
        if (start == 0 or not low[start - 1].isalnum()) and (end == len(low) or not low[end].isalnum()):
            (terms if weight else excepted).append((start, end, weight))
    total = sum(w for a, b, w in terms if not any(x <= a and b <= y for x, y, _ in excepted))
    return total / (1 + math.log1p(len(low) / 1000))


def learn_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "toxic", most_docs: int = 20_000, most_terms: int = 2_000,
                  exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from texts with a 0/1 label; rows with a null are passed over.

    Learns from a sample of about ``most_docs`` labels, in which equal texts count
    once.  A term must stand in at least one toxic text in a hundred, and its
    share among toxic texts must be ten times that among others, beyond three
    standard errors.  The ``most_terms`` heaviest terms reach the driver.
    Without any term all texts get the same score.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    rows = rows.where("label in (0, 1)")
    share = min(1.0, most_docs / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()
    drawn = stored(docs.sparkSession, texts.join(rows, "key").select("text", "label").dropDuplicates(["text"]), "labelled")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = [(w, y) for t, y in zip(*(c.to_pylist() for c in piece.columns))
                         for w in {"", *WORD.findall(fold(t))}]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in found], pa.string()), pa.array([y for _, y in found], pa.int32())],
                    names=["term", "label"])

    counts = drawn.mapInArrow(words, "term string, label int").groupBy("term") \
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    every = counts.where("term = ''").first()
    if every is None or not every.toxic:
        return Lexicon({}, exceptions, 0.0, -20.0)
    weight = F.log((F.col("toxic") + 0.5) / (every.toxic + 1)) - F.log((F.col("other") + 0.5) / (every.other + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    top = counts.where((F.length("term") > 2) & (F.col("toxic") >= every.toxic / 100) & (weight > 3 * error)) \
        .select("term", weight.alias("weight")).where(F.col("weight") > math.log(10)) \
        .orderBy(F.desc("weight"), "term").limit(most_terms)
    lexicon = Lexicon({r.term: r.weight for r in top.collect()}, exceptions)
    seen = score_texts(drawn, lexicon, raw=True).groupBy("evidence", "label").agg(F.count("*").alias("n")).toPandas()
    lexicon.slope, lexicon.offset = logistic_curve(*(seen[c].to_numpy(float) for c in ("evidence", "label", "n")))
    return lexicon


def logistic_curve(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit with a slight pull towards zero, by Newton's method."""
    both, beta = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(beta @ both, -30, 30)))
        pull = np.array([0.1, 1e-6])
        beta += np.linalg.solve((both * (times * p * (1 - p))) @ both.T + np.diag(pull),
                                both @ (times * (y - p)) - pull * beta)
    return float(beta[0]), float(beta[1])


_automata: dict[str, ahocorasick.Automaton] = {}


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """One automaton per worker process and lexicon, kept between tasks."""
    key = hashlib.sha256(json.dumps([lexicon.weights, lexicon.exceptions]).encode()).hexdigest()
    if key not in _automata:
        _automata.clear()
        _automata[key] = lexicon.automaton()
    return _automata[key]


def score_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text", raw: bool = False) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row.

    Null and empty texts hold no term and get the curve's lowest score.  With
    ``raw`` the length-normalised sum of weights is returned as ``evidence``.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        automaton = _automaton(lexicon) if lexicon.weights else None
        found = [evidence(automaton, t) if automaton else 0.0 for t in texts.to_pylist()]
        if raw:
            return [pa.array(found, pa.float64())]
        scores = [lexicon.probability(x) for x in found]
        return [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())]

    return add_columns(docs, text, [T.StructField("evidence", T.DoubleType())] if raw else SCORES, compute)


def held_out(key: str = "doc_id") -> Column:
    """Marks the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    lexicon = learn_lexicon(docs, labels.where(~held_out()))
    return score_texts(docs.withColumn("held_out", held_out()), lexicon) \
        .select("doc_id", "held_out", "score", "predicted")
