"""Byte-pair encoding of whole texts, and decoding back.

White space never lies inside a token of a word-end vocabulary, so a text is
encoded chunk by chunk between blanks, and a chunk seen before is looked up.
A chunk too long to encode at once is cut in halves down to short leaves.  The
leaves are encoded in parallel and joined as a tree: around each join a window
is encoded again and grown until its first and last token are those that the
two sides already have.  A token sequence is the encoding of a text exactly if
every two neighbours in it are, so the joined sequence is the one that encoding
the whole chunk would give.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cached_property
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from streamtable.llm.tables import add_columns

#: Characters of a chunk or word above which it is encoded as a tree.
LEAF_CHARS = 1024
#: Chunks whose encoding a worker remembers.
REMEMBERED = 250_000

ENCODED = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.StringType()),
           T.StructField("decoded", T.StringType())]
DIGESTS = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
           T.StructField("decoded_sha256", T.StringType())]


class Encoder:
    """Encodes texts with a ``tokenizers`` file whose vocabulary marks word ends."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        parts = json.loads(definition)
        self.suffix = parts["model"].get("end_of_word_suffix") or ""
        if not self.suffix or self.ids("Ab \t C") != self.ids("ab c"):
            raise ValueError("needs a vocabulary that marks word ends and ignores case and white space")
        parts |= {"normalizer": None, "pre_tokenizer": None, "added_tokens": [], "truncation": None,
                  "padding": None}
        self.model_only = json.dumps(parts)
        self.closed = Tokenizer.from_str(self.model_only)
        special = [re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(special) + ")") if special else None
        self.seen: dict[str, str] = {}

    @cached_property
    def open(self) -> Tokenizer:
        """Encodes text that ends inside a word, which only very long words need."""
        parts = json.loads(self.model_only)
        parts["model"]["end_of_word_suffix"] = None
        return Tokenizer.from_str(json.dumps(parts))

    def ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    def folded(self, text: str) -> str:
        """``text`` in lower case where that cannot change its encoding.

        The tokenizer composes characters before it lowers them, so both forms
        must be composed; special tokens are matched in the text as it stands.
        """
        low = text.replace("\u03a3", "\u03c3").lower()
        composed = low.isascii() or is_normalized("NFC", text) and is_normalized("NFC", low)
        return low if composed and not (self.special and self.special.search(low)) else text

    def encode(self, texts: list[str | None]) -> list[str]:
        """Per text: ids joined by blanks."""
        chunks = [[c for c in self.folded(t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                   if c] for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = set().union(*chunks) - self.seen.keys()
        ended = {c: c[:-1] for c in new if c[-1] in ".,;:!?" and c[:-1].isalpha()}
        for chunk in (new - ended.keys() | set(ended.values()) | {c[-1] for c in ended}) - self.seen.keys():
            self.seen[chunk] = self.look_up(chunk)
        for chunk, word in ended.items():
            self.seen[chunk] = f"{self.seen[word]} {self.seen[chunk[-1]]}"
        return [" ".join(filter(None, map(self.seen.__getitem__, row))) for row in chunks]

    def decode(self, ids: list[str | None]) -> list[str]:
        """Text of each row of ids joined by blanks, special tokens included."""
        return [self.whole.decode(list(map(int, (row or "").split())), skip_special_tokens=False) for row in ids]

    def look_up(self, chunk: str) -> str:
        """Ids of a chunk without white space, joined by blanks."""
        if len(chunk) > LEAF_CHARS:
            return " ".join(str(self.whole.token_to_id(t)) for t in self.long_chunk(chunk))
        if chunk.isascii() and chunk.isalpha() and chunk.islower():
            return " ".join([str(t.id) for t in self.closed.model.tokenize(chunk)])
        return " ".join(map(str, self.ids(chunk)))

    def long_chunk(self, chunk: str) -> list[str]:
        """Tokens of a chunk without white space: its long words go by tree."""
        tokens: list[str] = []
        for k, part in enumerate(self.special.split(chunk) if self.special else [chunk]):
            if k % 2:
                tokens.append(part)
                continue
            for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(part)):
                tokens += self.tree(word) if len(word) > LEAF_CHARS else self.closed.encode(word).tokens
        return tokens

    def tree(self, word: str) -> list[str]:
        """Tokens of one long word, from leaves joined in pairs."""
        leaves = [word[i:i + LEAF_CHARS] for i in range(0, len(word), LEAF_CHARS)]
        level = [e.tokens for e in self.open.encode_batch(leaves[:-1])] + [self.closed.encode(leaves[-1]).tokens]
        while len(level) > 1:
            last = len(level) - 1
            level = [self.join(level[i], level[i + 1], i + 1 == last) if i < last else level[i]
                     for i in range(0, len(level), 2)]
        return level[0]

    def join(self, left: list[str], right: list[str], ends: bool) -> list[str]:
        """Tokens of the text of ``left`` and ``right``; ``ends``: the word ends with ``right``."""
        near = 2
        while True:
            a, b = left[-near:], right[:near]
            at_end = ends and near >= len(right)
            text = "".join(a + b)
            if at_end:
                text = text.removesuffix(self.suffix)
            window = (self.closed if at_end else self.open).encode(text).tokens
            if (near >= len(left) or window[0] == a[0]) and (near >= len(right) or window[-1] == b[-1]):
                return left[:-near] + window + right[near:]
            near *= 2


_encoders: dict[str, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder per worker process and vocabulary, kept between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def _shared(df: DataFrame, tokenizer_file: str) -> Broadcast[str]:
    """The tokenizer file's content, for the workers."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", digests: bool = False, decode: bool = True) -> DataFrame:
    """``df`` with the token count, ids and text decoded from the ids of every row.

    Without ``decode`` the decoded text is left out.
    ``ids`` are decimal and joined by one blank; with ``digests`` the SHA-256 of
    both strings stands in their place.  A null text counts as empty and gives
    no tokens.  The vocabulary is read once on the driver and travels with the
    query.  Rows, repeated ones too, are encoded each on its own.
    """
    vocabulary = _shared(df, tokenizer_file)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(vocabulary.value)
        ids = encoder.encode(texts.to_pylist())
        n = [row.count(" ") + 1 if row else 0 for row in ids]
        both = [ids, encoder.decode(ids)] if decode else [ids]
        if digests:
            both = [[hashlib.sha256(x.encode()).hexdigest() for x in column] for column in both]
        return [pa.array(n, pa.int64()), *(pa.array(column, pa.string()) for column in both)]

    return add_columns(df, text, (DIGESTS if digests else ENCODED)[:3 if decode else 2], compute)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``df`` with the text ``decoded`` from the ids of every row.

    ``ids`` are as :func:`encode_texts` gives them; null ones give an empty text.
    """
    vocabulary = _shared(df, tokenizer_file)

    def compute(rows: pa.Array) -> list[pa.Array]:
        return [pa.array(_encoder(vocabulary.value).decode(rows.to_pylist()), pa.string())]

    return add_columns(df, ids, ENCODED[2:], compute)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, path, digests=True).select("doc_id", *(f.name for f in DIGESTS))
