"""Encoding, secrets, languages and toxicity on small texts built here."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, normalizers, pre_tokenizers, trainers

from streamtable.llm import bpe, credentials, langid, toxicity

WORD_ENDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [None, "", " \n ", "!", "z" * 5000, "Ünïcode\x85text\x1c and 日本語 <|endoftext|>", "İΣΣ ς H̱ it's"]


def frame(spark, texts):
    """Rows with ids, and a column that clashes with names the operators add."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, SCORE string")


@pytest.mark.skipif(not os.path.exists(WORD_ENDS), reason="needs the vocabulary in TOKENIZER_DIR")
def test_encoding_equals_the_library(spark):
    rng = random.Random(3)
    long_words = ["".join(rng.choices(["the", "ing", "é", "sch", "a", "1!"], k=k)) for k in (300, 1500, 6000)]
    texts = [*ODD, *long_words, "Plain text, twice.", "Plain text, twice."]
    whole = Tokenizer.from_file(WORD_ENDS)
    for row in bpe.encode_texts(frame(spark, texts), WORD_ENDS).collect():
        want = whole.encode(texts[row.doc_id] or "", add_special_tokens=False)
        assert row.ids == " ".join(map(str, want.ids)) and row.n_tokens == len(want.ids)
        assert row.decoded == whole.decode(want.ids, skip_special_tokens=False)


def test_ids_decode_by_the_rules_of_the_tokenizer(spark, tmp_path):
    words = Tokenizer(models.BPE(end_of_word_suffix="</w>"))
    words.normalizer, words.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    words.decoder = decoders.BPEDecoder(suffix="</w>")
    text = "the rain falls on the plain"
    words.train_from_iterator([text], trainers.BpeTrainer(vocab_size=40, end_of_word_suffix="</w>", show_progress=False))
    words.save(path := f"{tmp_path}/words.json")
    encoded = bpe.encode_texts(frame(spark, [text, "", None]), path)
    assert [r.decoded for r in encoded.orderBy("doc_id").collect()] == [text, "", ""]
    ids = " ".join(map(str, words.encode("plain rain").ids))
    rows = spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids string")
    assert {r.doc_id: r.decoded for r in bpe.decode_ids(rows, path).collect()} == {1: "plain rain", 2: ""}


def test_known_secrets_and_random_strings(spark):
    # All credentials here are made up for the test.
    texts = [*ODD, "token:short then secret = 'abcdef12'", "AKIA" + "Q7" * 10, "x " + "0f" * 13 + " y",
             "key Zk3vQ9xLr8TbW2mNc5HyJ7dPq4Fs end", "zzzzzzzzzzzzzzzzzzzzzzzz1"]
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
            for r in credentials.find_secrets(frame(spark, texts)).collect()}
    n = len(ODD)
    assert all(rows[i] == [] for i in range(n))
    assert rows[n] == [("assign", 17, 35)]
    assert rows[n + 1] == [("access", 0, 24)]
    assert rows[n + 2] == [("hex", 2, 28)]
    assert rows[n + 3] == [("random", 4, 32)]
    assert rows[n + 4] == []
    masked = credentials.mask_secrets(frame(spark, texts))
    assert masked.columns == ["doc_id", "text", "SCORE"]
    assert masked.where(f"doc_id = {n + 2}").first().text == "x [secret] y"


def test_languages_of_unseen_words(spark):
    # Made-up words of two made-up languages.
    rng = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "pft", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.learn_languages(docs.where("doc_id < 60"))
    found = langid.identify_languages(docs.where("doc_id >= 60"), model)
    assert found.where("lang <> lang_pred").count() == 0
    odd = langid.identify_languages(frame(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd)
    assert langid.learn_languages(docs.limit(0)) is None


def test_toxicity_folds_stand_ins_and_heeds_exceptions(spark):
    # Made-up texts; "blarg" stands for an insult.
    clean = [f"you quiet text number {i} about things" for i in range(60)]
    bad = [f"you blarg number {i}" for i in range(40)]
    docs = frame(spark, clean + bad)
    labels = docs.select("doc_id", (F.col("doc_id") >= 60).cast("int").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs, labels, exceptions=("blarg soup",))
    texts = ["such a BL4RG!", "some blarg soup", "blargs are fine", None, ""]
    found = toxicity.score_texts(frame(spark, texts), lexicon).orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [1, 0, 0, 0, 0]
    empty = toxicity.learn_lexicon(docs.limit(0), labels)
    assert toxicity.score_texts(docs, empty).where("predicted = 1").count() == 0


def test_span_digest_of_a_text_without_secrets(spark, tmp_path):
    frame(spark, ["nothing here"]).write.parquet(f"{tmp_path}/documents.parquet")
    row = credentials.document_secrets(spark, str(tmp_path)).first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest() and row.spans == ""
