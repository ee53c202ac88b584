"""Language identification by a small recurrent network over bytes.

A bidirectional gated recurrent network reads the bytes of each word and gives
every byte a probability for each language; a document's probabilities pool
those of all its bytes.  The state starts anew with every word, so a word's
bytes are labelled once however often it occurs.  The network is trained on the
driver, in numpy, by backpropagation through time.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.llm.tables import add_columns

WORD = re.compile(r"[^\W\d_]+")
#: Bytes of a word that are read as one sequence; longer words are cut.
SEQUENCE = 24
#: Words whose probabilities a worker remembers.
REMEMBERED = 200_000
UNDETERMINED = "und"

LABELS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Reader:
    """One direction of the network: a gated recurrent layer over byte codes."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.inputs = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.state = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)

    def read(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte, ``(bytes, words, hidden)``; ``codes`` is ``(bytes, words)``."""
        h = self.state.shape[0]
        now = np.zeros((codes.shape[1], h), np.float32)
        states, steps = np.empty((*codes.shape, h), np.float32), []
        for t, byte in enumerate(codes):
            fed, back = self.inputs[byte], now @ self.state
            gates = sigmoid(fed[:, :2 * h] + back[:, :2 * h])
            reset, update = gates[:, :h], gates[:, h:]
            fresh = np.tanh(fed[:, 2 * h:] + reset * back[:, 2 * h:])
            if keep:
                steps.append((now, gates, fresh, back[:, 2 * h:]))
            now = fresh + update * (now - fresh)
            states[t] = now
        return states, steps

    def learn(self, codes: np.ndarray, steps: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of inputs and state, given the loss's gradient by each state."""
        h = self.state.shape[0]
        inputs, state, later = np.zeros_like(self.inputs), np.zeros_like(self.state), 0
        for t in range(len(codes) - 1, -1, -1):
            before, gates, fresh, back = steps[t]
            reset, update = gates[:, :h], gates[:, h:]
            d = error[t] + later
            d_fresh = d * (1 - update) * (1 - fresh * fresh)
            d_gates = np.concatenate([d_fresh * back, d * (before - fresh)], 1) * gates * (1 - gates)
            np.add.at(inputs, codes[t], np.concatenate([d_gates, d_fresh], 1))
            d_back = np.concatenate([d_gates, d_fresh * reset], 1)
            state += before.T @ d_back
            later = d * update + d_back @ self.state.T
        return [inputs, state]


class ByteLabeller:
    """Gives every byte of a word log probabilities over ``langs``."""

    def __init__(self, langs: list[str], hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.langs = langs
        self.ahead, self.behind = Reader(rng, hidden), Reader(rng, hidden)
        self.out = rng.normal(0, 0.1, (2 * hidden + 1, len(langs))).astype(np.float32)

    def label(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        ahead, steps = self.ahead.read(codes, keep)
        behind, steps_back = self.behind.read(codes[::-1], keep)
        states = np.concatenate([ahead, behind[::-1], np.ones((*codes.shape, 1), np.float32)], 2)
        logits = states @ self.out
        logits -= logits.max(2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(2, keepdims=True)), (states, steps, steps_back)

    def train(self, words: list[str], shares: np.ndarray, weights: np.ndarray, steps: int = 800,
              batch: int = 256, rate: float = 0.01, seed: int = 0) -> ByteLabeller:
        """Fits the network to words with the ``shares`` of each language, by Adam."""
        rng = np.random.default_rng(seed)
        by_size = [(codes, shares[rows], weights[rows] / weights[rows].sum(), weights[rows].sum())
                   for rows, codes in sequences(words)]
        chance = np.array([x[3] for x in by_size]) / sum(x[3] for x in by_size)
        values = [self.ahead.inputs, self.ahead.state, self.behind.inputs, self.behind.state, self.out]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        hidden = self.ahead.state.shape[0]
        for step in range(1, steps + 1):
            codes, want, weight, _ = by_size[rng.choice(len(by_size), p=chance)]
            pick = rng.choice(codes.shape[1], batch, p=weight)
            codes = codes[:, pick]
            found, (states, ahead, behind) = self.label(codes, keep=True)
            error = (np.exp(found) - want[pick]) / codes.size
            back = error @ self.out.T
            gradients = [*self.ahead.learn(codes, ahead, back[:, :, :hidden]),
                         *self.behind.learn(codes[::-1], behind, back[::-1, :, hidden:2 * hidden]),
                         np.einsum("tnh,tnl->hl", states, error)]
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for value, gradient, (mean, square) in zip(values, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                value -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return self

    def sums(self, words: list[str]) -> np.ndarray:
        """Per word: summed log probabilities of its bytes by language, then its bytes."""
        out = np.zeros((len(words), len(self.langs) + 1), np.float32)
        for rows, codes in sequences(words):
            for start in range(0, len(rows), 4096):
                part = slice(start, start + 4096)
                np.add.at(out, rows[part], np.pad(self.label(codes[:, part])[0].sum(0), ((0, 0), (0, 1)),
                                                  constant_values=codes.shape[0]))
        return out


def sequences(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and byte codes ``(bytes, words)`` of all words, by length in bytes.

    A blank stands before and after each word; long words are cut.
    """
    by_size: dict[int, tuple[list[int], list[bytes]]] = {}
    for i, word in enumerate(words):
        raw = b" %b " % word.encode("utf-8", "replace")
        for start in range(0, len(raw), SEQUENCE):
            part = raw[start:start + SEQUENCE]
            rows, parts = by_size.setdefault(len(part), ([], []))
            rows.append(i)
            parts.append(part)
    return [(np.array(rows), np.frombuffer(b"".join(parts), np.uint8).reshape(-1, size).T)
            for size, (rows, parts) in sorted(by_size.items())]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_lang: int = 1000,
                    words_per_lang: int = 15_000) -> ByteLabeller | None:
    """A network fitted to the commonest words of each language.

    Words are counted over a sample of about ``docs_per_lang`` documents of each
    language; the ``words_per_lang`` commonest reach the driver.  Rows with a
    null text or language are passed over.  None if no row is left.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_lang / n))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    langs = sorted(sizes)
    found: dict[str, np.ndarray] = {}
    commonest = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    for r in counts.withColumn("rank", commonest).where(F.col("rank") <= words_per_lang).collect():
        found.setdefault(r.word, np.zeros(len(langs), np.float32))[langs.index(r.lang)] = r.n
    if not found:
        return None
    found = dict(sorted(found.items()))
    times = np.stack(list(found.values()))
    # Each language counts alike, however many documents it has.
    even = times / np.maximum(times.sum(0), 1)
    return ByteLabeller(langs).train(list(found), even / even.sum(1, keepdims=True), np.sqrt(even.sum(1)))


_known: dict[bytes, tuple[dict[str, int], np.ndarray]] = {}


def label_texts(model: ByteLabeller, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and probability of each text, pooled over all its bytes."""
    key = model.out.tobytes()
    index, sums = _known.get(key, ({}, np.zeros((0, len(model.langs) + 1), np.float32)))
    if len(index) > REMEMBERED:
        index, sums = {}, sums[:0]
    words = [WORD.findall((t or "").lower()) for t in texts]
    new = list(set().union(*words) - index.keys())
    index.update(zip(new, range(len(index), len(index) + len(new))))
    sums = np.concatenate([sums, model.sums(new)])
    _known.clear()
    _known[key] = index, sums
    out = []
    for row in words:
        if not any(c.isalpha() for word in row for c in word):
            out.append((UNDETERMINED, 0.0))
            continue
        *total, size = sums[np.fromiter(map(index.__getitem__, row), np.int64, len(row))].sum(0, dtype=np.float64)
        chance = np.exp((np.array(total) - max(total)) / size)
        best = int(np.argmax(total))
        out.append((model.langs[best], float(1 / chance.sum())))
    return out


def identify_languages(docs: DataFrame, model: ByteLabeller | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of every row.

    Texts that are null or hold no letter get :data:`UNDETERMINED` and 0, and so
    do all texts when there was nothing to learn from.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = label_texts(model, texts.to_pylist()) if model else [(UNDETERMINED, 0.0)] * len(texts)
        langs, scores = zip(*found)
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, text, LABELS, compute)


def held_out(key: str = "doc_id") -> Column:
    """Marks the quarter of the documents from which no language is learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "lang_pred", "score")
