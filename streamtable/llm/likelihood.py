"""Language-model scores from all ways to cut words into subwords.

A word's probability sums over every segmentation into pieces of an existing
vocabulary: the word is a lattice whose arcs are pieces, and a forward recursion
in log space adds up all paths.  The vocabulary's own scores give the pieces
their first weights; passes over all distinct words of the corpus then fit them.
Words that the corpus holds are arcs of their own, weighted by their counts, so
the model grows with the corpus, and the lattice shares out what is left for new
words.  A text's probability is that of its words and of its end.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched, chain
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from streamtable.llm.tables import pieces, stored

#: Marks the beginning of a word in the vocabulary's pieces.
WORD_START = "▁"
#: The end of a text is counted as the word without letters.
END = b""
#: Words that a task counts before it hands them on.
HELD_WORDS = 200_000
#: The most frequent words go to every task: at most this many, of at most so many bytes.
SHARED_WORDS, SHARED_BYTES = 50_000, 64
#: Passes that fit the pieces' weights to the corpus.
FITTING_PASSES = 2
#: How many words' worth of evidence the vocabulary's own scores are.
PRIOR_WORDS = 1000.0
#: Words that are taken through the lattice together.
WORDS_AT_ONCE = 4096
#: Words of more bytes go one by one, and are fitted stretch by stretch.
LONG_WORD = 64


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def log_sum(terms: list[float]) -> float:
    """Logarithm of the sum of numbers given by their logarithms."""
    top = max(terms)
    return top + log(sum([exp(t - top) for t in terms])) if len(terms) > 1 else top


class Lattice:
    """Pieces with log weights: those that begin a word and those that continue one.

    The weights of the first sum to one, and so do those of the others with
    ``stop``, the chance that a word ends after a piece; so the probabilities
    of all words sum to one.  Every byte can be a piece, so every word has a path.

    Both kinds are kept as tries: ``steps`` leads from a node and a byte to the next
    node, and a node's weight is that of the piece that ends there, if any.
    """

    FIRST, LATER = 0, 1

    def __init__(self, vocabulary: list[tuple[str, float]]):
        """``vocabulary``: pieces and their scores, of which only the order counts."""
        ranks = {(self.FIRST, b""): len(vocabulary)} | {(self.LATER, bytes([b])): len(vocabulary) + b for b in range(256)}
        for rank, (piece, _) in enumerate(sorted(vocabulary, key=lambda v: -v[1])):
            kind = self.FIRST if piece.startswith(WORD_START) else self.LATER
            text = piece.removeprefix(WORD_START)
            if text.encode().split() == [text.encode().lower()] and WORD_START not in text:
                ranks[kind, text.encode()] = min(rank, ranks.get((kind, text.encode()), rank))
        self.steps: dict[int, int] = {}
        nodes = []
        for kind, text in ranks:
            node = kind
            for byte in text:
                node = self.steps.setdefault(node << 8 | byte, len(self.steps) + 2)
            nodes.append(node)
        self.keys = np.array(sorted(self.steps))
        self.targets = np.array([self.steps[k] for k in self.keys.tolist()])
        self.begins, self.goes_on = (np.array([n for n, (kind, _) in zip(nodes, ranks) if kind == k]) for k in (self.FIRST, self.LATER))
        # Frequencies of words and pieces fall roughly with their rank.
        self.prior = np.zeros(len(self.steps) + 2)
        self.prior[nodes] = 1 / (np.array(list(ranks.values())) + 10.0)
        self.weigh(np.zeros(len(self.prior)), 0.0)

    def weigh(self, expected: np.ndarray, words: float) -> None:
        """Sets the weights by how often each piece is expected in so many words."""
        self.weights = np.full(len(self.prior), -np.inf)
        for nodes, stops in (self.begins, 0.0), (self.goes_on, words + PRIOR_WORDS):
            counts = expected[nodes] + PRIOR_WORDS * self.prior[nodes] / self.prior[nodes].sum()
            self.weights[nodes] = np.log(counts / (counts.sum() + stops))
            self.stop = log(stops / (counts.sum() + stops)) if stops else 0.0

    def walk(self, words: list[bytes], start: int, arcs: list | None = None) -> np.ndarray:
        """Log weight of all paths from the start to each place of each word.

        ``start``: the kind of the first piece.  Every arc taken goes to ``arcs``: where
        it starts and ends, for which words, its node and the weight of the paths
        that end with it.
        """
        width = max(1, *map(len, words))
        # Short words are filled up with blanks, which no piece holds.
        text = np.frombuffer(b"".join(w.ljust(width) for w in words), np.uint8).reshape(-1, width).T.astype(np.int64)
        reached = np.full((width + 1, len(words)), -np.inf)
        reached[0] = self.weights[self.FIRST] if start == self.FIRST else 0.0
        sources = [(-1, self.FIRST, np.zeros(len(words)))] if start == self.FIRST else []
        for at, kind, sofar in sources + [(i, self.LATER, reached[i]) for i in range(width)]:
            rows = np.flatnonzero(sofar > -np.inf)
            nodes = np.full(len(rows), kind)
            for end in range(max(at, 0) + 1, width + 1):
                keys = nodes << 8 | text[end - 1, rows]
                found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                alive = self.keys[found] == keys
                rows, nodes = rows[alive], self.targets[found[alive]]
                if not len(rows):
                    break
                weights = self.weights[nodes]
                piece = weights > -np.inf
                ends = rows[piece]
                value = sofar[ends] + weights[piece]
                reached[end, ends] = np.logaddexp(reached[end, ends], value)
                if arcs is not None:
                    arcs.append((at, end, ends, nodes[piece], value))
        return reached

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability, over all its segmentations."""
        sizes = np.array([len(w) for w in words])
        order, out = np.argsort(sizes), np.empty(len(words))
        short = int(np.count_nonzero(sizes <= LONG_WORD))
        for i in range(0, short, WORDS_AT_ONCE):
            some = order[i:min(i + WORDS_AT_ONCE, short)]
            out[some] = self.walk([words[k] for k in some], self.FIRST)[sizes[some], np.arange(len(some))]
        for k in order[short:]:
            out[k] = self.long_word(words[k])
        return out + self.stop

    def long_word(self, word: bytes) -> float:
        """The same for one word, without its end, in memory that does not grow with it."""
        into = defaultdict(list, {0: [float(self.weights[self.FIRST])]})
        for at, node in chain([(0, self.FIRST)], ((i, self.LATER) for i in range(len(word)))):
            reached = log_sum(into.pop(at)) if node == self.LATER else 0.0
            for end in range(at + 1, len(word) + 1):
                node = self.steps.get(node << 8 | word[end - 1])
                if node is None:
                    break
                if self.weights[node] > -np.inf:
                    into[end].append(reached + float(self.weights[node]))
        return log_sum(into[len(word)])

    def expect(self, words: list[bytes], counts: np.ndarray) -> None:
        """Adds to ``counts`` how often each piece is expected in the words."""
        stretches = [(self.LATER if i else self.FIRST, w[i:i + LONG_WORD]) for w in words for i in range(0, len(w), LONG_WORD)]
        for start in (self.FIRST, self.LATER):
            some = sorted((w for kind, w in stretches if kind == start), key=len)
            for group in batched(some, WORDS_AT_ONCE):
                arcs: list = []
                reached = self.walk(group, start, arcs)
                # Share of the paths that pass each place, from the end backwards.
                share = np.zeros_like(reached)
                share[[len(w) for w in group], np.arange(len(group))] = 1.0
                for at, end, rows, nodes, value in reversed(arcs):
                    part = share[end, rows] * np.exp(value - reached[end, rows])
                    np.add.at(counts, nodes, part)
                    if at >= 0:
                        share[at, rows] += part
                if start == self.FIRST:
                    counts[self.FIRST] += share[0].sum()


def read_vocabulary(file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a ``sentencepiece`` model, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: every distinct word of all texts and its count in those that are ``learned`` from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

        counts: Counter = Counter()
        for batch in batches:
            for piece in pieces(batch, "text"):
                for text, learned in zip(piece.column("text").to_pylist(), piece.column("learned").to_pylist()):
                    words = tokens_of(text)
                    counts.update([*words, END] if learned else dict.fromkeys([*words, END], 0))
                if len(counts) > HELD_WORDS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    return docs.select("text", "learned").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit(spark: SparkSession, counts: DataFrame, lattice: Lattice, passes: int) -> None:
    """Fits the lattice's weights to the distinct words that were learned.

    The pieces' expected counts, one number for each piece of the vocabulary, are
    all that reaches the driver.
    """
    words = counts.where((F.col("n") > 0) & (F.length("word") > 0)).select("word")
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(lattice)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, sums = 0, np.zeros(len(shared.value.weights))
            for batch in batches:
                seen += batch.num_rows
                shared.value.expect(batch.column("word").to_pylist(), sums)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(range(-1, len(sums)), pa.int32()), "n": pa.array([float(seen), *sums])})

        sums = np.zeros(len(lattice.weights) + 1)
        for row in words.mapInArrow(expected, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            sums[row.piece + 1] = row.n
        lattice.weigh(sums[1:], sums[0])


class Corpus(NamedTuple):
    """What was learned from: all tokens, distinct tokens, distinct words, and words seen once and twice."""

    tokens: int
    types: int
    words: int
    once: int
    twice: int


SCORED = T.StructType([
    T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType()), T.StructField("known", T.LongType()),
    T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType())])


def score_words(spark: SparkSession, counts: DataFrame, lattice: Lattice, corpus: Corpus) -> DataFrame:
    """Every word with the logarithms (base 10) of its probability.

    ``base`` adds one to each count.  ``score`` takes a little from each count and
    leaves it to the lattice: the more, the more words were seen just once.
    """
    discount = corpus.once / (corpus.once + 2 * corpus.twice) if corpus.twice else 0.5
    freed, total = discount * corpus.words + 0.5, corpus.tokens + 1
    shared = spark.sparkContext.broadcast(lattice)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            with np.errstate(divide="ignore"):
                own = np.log(np.maximum(n - discount, 0) / total)
            scores = np.logaddexp(own, log(freed / total) + shared.value.log_probabilities(words)) / log(10)
            scores = np.where([w == END for w in words], np.log10((n + 0.5) / total), scores)
            base = np.log10((n + 1) / (corpus.tokens + corpus.types + 1))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array((n > 0).astype(np.int64)),
                                              pa.array(base), pa.array(scores, pa.float64())], names=SCORED.names)

    return counts.mapInArrow(score, SCORED)


def frequent_words(scored: DataFrame) -> DataFrame:
    """The most frequent words, at most :data:`SHARED_WORDS`, by whole levels of frequency."""
    short = scored.where((F.col("n") > 0) & (F.length("word") <= SHARED_BYTES)).withColumn("level", F.floor(8 * F.log2("n")))
    taken, lowest = 0, 1 << 31
    # Eight levels for every doubling of a count: a few hundred rows at most.
    for row in sorted(short.groupBy("level").agg(F.count("*").alias("words")).collect(), reverse=True):
        taken += row.words
        if taken > SHARED_WORDS:
            break
        lowest = row.level
    return short.where(F.col("level") >= lowest)


SUMS = ["n_tokens", "n_known", "base_score", "score"]
PARTS = T.StructType([
    T.StructField("row", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
    T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
    T.StructField("words", T.ArrayType(T.BinaryType())), T.StructField("ns", T.ArrayType(T.LongType()))])
ARROW_PARTS = to_arrow_schema(PARTS)


def score_texts(spark: SparkSession, docs: DataFrame, vocabulary_file: str, learned: Column, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the log probability (base 10) of its text.

    The model learns from the rows for which ``learned`` holds; a null counts as
    no.  A null text is empty, and an empty text still has its end.  Repeated rows
    count and are scored each on their own.  With nothing to learn from, the
    vocabulary's own scores decide.  Appended columns, which replace others of the
    same name: ``n_tokens`` (words and the end), ``n_known`` (those that were
    learned), ``train_tokens``, ``base_score`` (each token by its count plus one)
    and ``score``.
    """
    docs = docs.drop("train_tokens", *SUMS)
    rows = stored(spark, docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"), F.coalesce(learned, F.lit(False)).alias("learned")), "rows")
    texts = rows.select("row", F.col(f"doc.{text}").alias("text"), "learned")
    counts = stored(spark, count_words(texts), "word_counts")
    known, word = F.col("n") > 0, F.length("word") > 0
    corpus = Corpus(*counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(known), F.count_if(known & word),
                                F.count_if((F.col("n") == 1) & word), F.count_if((F.col("n") == 2) & word)).first())
    lattice = Lattice(read_vocabulary(vocabulary_file))
    fit(spark, counts, lattice, FITTING_PASSES)
    scored = stored(spark, score_words(spark, counts, lattice, corpus), "word_scores")

    # Frequent words are looked up where the texts are; only the others are joined.
    shared = spark.sparkContext.broadcast({bytes(r.word): (r.known, r.base, r.score) for r in frequent_words(scored).collect()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                out = []
                for row, value in zip(piece.column("row").to_pylist(), piece.column("text").to_pylist()):
                    words = Counter(tokens_of(value))
                    words[END] = 1
                    known, base, score, rare = 0, 0.0, 0.0, {}
                    for word, n in words.items():
                        if word in table:
                            one = table[word]
                            known += n * one[0]
                            base += n * one[1]
                            score += n * one[2]
                        else:
                            rare[word] = n
                    out.append((row, words.total(), known, base, score, list(rare), list(rare.values())))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW_PARTS.types)], schema=ARROW_PARTS)

    parts = stored(spark, texts.select("row", "text").mapInArrow(look_up, PARTS), "parts")
    rare = parts.select("row", F.explode(F.arrays_zip("words", "ns")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.ns").alias("times"))
    joined = rare.join(scored, "word").select(
        "row", F.lit(0).cast("long").alias("n_tokens"), (F.col("times") * F.col("known")).alias("n_known"),
        (F.col("times") * F.col("base")).alias("base_score"), (F.col("times") * F.col("score")).alias("score"))
    sums = parts.select("row", *SUMS).union(joined).groupBy("row").agg(*(F.sum(c).alias(c) for c in SUMS))
    return rows.join(sums, "row").select("doc.*", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(spark, docs, file, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
