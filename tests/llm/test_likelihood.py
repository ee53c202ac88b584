"""Subword lattices against all segmentations, and text scores against a plain model."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtable.llm import likelihood
from streamtable.llm.likelihood import Lattice

PIECES = [(p, -float(i)) for i, p in enumerate(["▁th", "e", "▁the", "re", "er", "▁", "t", "h", "he", "▁é", "é", "ée", "▁a", "Upper", "▁▁"])]


def segmentations(lattice, word):
    """Every way to cut a word: its pieces' nodes."""
    def ways(at, node):
        if at == len(word):
            yield []
            return
        for end in range(at + 1, len(word) + 1):
            node = lattice.steps.get(node << 8 | word[end - 1])
            if node is None:
                return
            if lattice.weights[node] > -np.inf:
                for rest in ways(end, Lattice.LATER):
                    yield [node, *rest]

    yield from ways(0, Lattice.FIRST)
    for rest in ways(0, Lattice.LATER):
        yield [Lattice.FIRST, *rest]


def test_lattices_sum_over_all_segmentations():
    lattice = Lattice(PIECES)
    words = [w.encode() for w in ("there", "the", "é", "éée", "zz", "t", "hehehe")]
    for _ in range(2):
        chances = [sum(math.exp(lattice.weights[s].sum() + lattice.stop) for s in segmentations(lattice, w)) for w in words]
        assert np.allclose(np.exp(lattice.log_probabilities(words)), chances)
        assert np.allclose([lattice.long_word(w) + lattice.stop for w in words], np.log(chances))
        expected = np.zeros(len(lattice.weights))
        for word, chance in zip(words, chances):
            for cut in segmentations(lattice, word):
                np.add.at(expected, cut, math.exp(lattice.weights[cut].sum() + lattice.stop) / chance)
        counts = np.zeros(len(lattice.weights))
        lattice.expect(words, counts)
        assert np.allclose(counts, expected)
        lattice.weigh(counts, len(words))


def test_probabilities_of_all_words_sum_to_one():
    lattice = Lattice(PIECES)
    first, later = (np.exp(lattice.weights[n]).sum() for n in (lattice.begins, lattice.goes_on))
    assert math.isclose(first, 1) and math.isclose(later + math.exp(lattice.stop), 1)


@pytest.fixture()
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_texts_against_a_plain_model(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(likelihood, "SHARED_WORDS", 4)
    texts = ["The rain in Spain", "the rain  stays\tmainly", None, "", "A plain, the plain.", "unseen words of rain", "x" * 5000, "the the é É"]
    rows = [(i if i else None, t, i not in (5, 7), "clashes") for i, t in enumerate(texts)] + [(4, texts[4], True, "clashes")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mine boolean, score string").repartition(3)
    got = likelihood.score_texts(spark, docs, vocabulary, F.col("mine")).collect()

    def tokens(text):
        return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) + [""]

    learned = Counter(t for _, text, mine, _ in rows if mine for t in tokens(text))
    total, types = sum(learned.values()), len(learned)
    assert len(got) == len(rows)
    for r in got:
        base = sum(math.log10((learned[t] + 1) / (total + types + 1)) for t in tokens(r.text))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens(r.text)), sum(t in learned for t in tokens(r.text)), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    scores = {r.text: r.score for r in got}
    assert scores["The rain in Spain"] > scores["unseen words of rain"]
    assert likelihood.score_texts(spark, docs.limit(0), vocabulary, F.col("mine")).count() == 0
    unlearned = likelihood.score_texts(spark, docs, vocabulary, F.lit(None).cast("boolean")).collect()
    assert all(r.n_known == r.train_tokens == 0 and -math.inf < r.score < 0 for r in unlearned)
