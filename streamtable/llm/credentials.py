"""Secrets in free text: known credential forms, and strings that look random.

Known forms are matched by pattern.  Other candidates are long runs of
code-like characters that hold a digit.  Each is read in the encoding that its
characters suggest and put through three tests of randomness: uniform use of
the alphabet (chi-squared), runs above and below the middle of the alphabet,
and serial correlation.  What they find to be ordered is not reported.

Short strings can seldom be proven ordered, so a report also needs evidence: the
letters and the runs of small letters, capitals, digits and signs have to be far
likelier in random strings than in names and words.  Both judgements are made by
the Benjamini-Hochberg procedure over all candidates of one encoding and length
class, which limits the share of wrong ones in each.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.llm.tables import add_columns, pieces

#: Known forms, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Holds every access and hex match, so a text without such a run has neither.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Encodings from the narrowest on: name, alphabet in code order.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [(name, {c: i for i, c in enumerate(alphabet)}) for name, alphabet in (
    ("hex", DIGITS + "abcdef"), ("HEX", DIGITS + "ABCDEF"), ("base32", LOWER.upper() + "234567"),
    ("base36", DIGITS + LOWER), ("BASE36", DIGITS + LOWER.upper()), ("base62", LOWER.upper() + LOWER + DIGITS),
    ("base64", LOWER.upper() + LOWER + DIGITS + "+/"), ("base64url", LOWER.upper() + LOWER + DIGITS + "-_"))]

#: Frequency of the letters a to z in English text, in per cent.
LETTERS = dict(zip(LOWER, (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0,
                           6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)))
#: Chance that a small letter, capital, digit or sign (columns) follows one of them (rows) in names and words.
FOLLOWS = {"a": {"a": 0.82, "A": 0.08, "0": 0.04, "-": 0.06}, "A": {"a": 0.70, "A": 0.24, "0": 0.02, "-": 0.04},
           "0": {"a": 0.10, "A": 0.10, "0": 0.65, "-": 0.15}, "-": {"a": 0.50, "A": 0.30, "0": 0.18, "-": 0.02}}

#: Bins of -log10 p in which the corpus-wide p-values are counted.
BINS_PER_DECADE, MOST_BINS = 4, 80

FOUND = T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the known forms, by start, then kind."""
    found = []
    low = text.encode("utf-8", "surrogatepass").lower()
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if RUN.search(text):
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def randomness(word: str) -> tuple[str, float, float] | None:
    """Encoding of ``word``, the p-value of its being random in it, and the evidence for that; or None."""
    name, codes = next(((n, a) for n, a in ENCODINGS if all(c in a for c in word)), (None, {}))
    if name is None or word.isalpha() or word.isdigit():
        return None
    x, k, n = [codes[c] for c in word], len(codes), len(word)
    counts = [0] * k
    for c in x:
        counts[c] += 1
    chi = sum((c - n / k) ** 2 for c in counts) * k / n
    # Wilson-Hilferty: the cube root of a chi-squared value is nearly normal.
    free = k - 1
    uniform = upper_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = [c >= k / 2 for c in x]
    up = sum(high)
    pairs = 2 * up * (n - up)
    spread = pairs * (pairs - n) / (n * n * (n - 1))
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    turns = 2 * upper_tail(abs(runs - 1 - pairs / n) / math.sqrt(spread)) if spread > 0 else 2.0 ** (1 - n)
    middle = (k - 1) / 2
    serial = sum((a - middle) * (b - middle) for a, b in zip(x, x[1:])) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    # Fisher: twice the summed -log p of three tests is chi-squared with six degrees.
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, turns, 2 * upper_tail(abs(serial))))
    return name, math.exp(-half) * (1 + half + half * half / 2), evidence(word, k)


def evidence(word: str, alphabet: int) -> float:
    """How much likelier a word is random than a name, as a power of ten.

    By Markov's inequality a name reaches ``e`` with a chance of at most ``10 ** -e``.
    """
    name, last = 0.0, "a"
    for c in word:
        kind = "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"
        share = LETTERS[c.lower()] / 100 if kind in "aA" else 0.1 if kind == "0" else 0.25
        name += math.log10(FOLLOWS[last][kind] * share)
        last = kind
    return -len(word) * math.log10(alphabet) - name


def upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def binned(power: float) -> int:
    """The bin of a p-value given as a negative power of ten."""
    return max(0, min(MOST_BINS, int(power * BINS_PER_DECADE)))


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str, int, int, int]]:
    """Runs that no known form touches: ``(start, end, encoding, length class, ordered, random)``.

    The last two are the bins of how unlikely the run is as a random string and as a name.
    """
    for m in RUN.finditer(text):
        word = m[0].rstrip("=")
        start, end = m.start(), m.start() + len(word)
        if len(word) < 20 or any(a < end and start < b for a, _, b in known):
            continue
        if tested := randomness(word):
            code, p, power = tested
            yield start, end, code, min(40, int(2 * math.log2(len(word)))), binned(-math.log10(max(p, 1e-300))), binned(power)


#: For each judgement, encoding and length class, the lowest bin that counts.
Cuts = dict[tuple[str, str, int], int]


def judged_cuts(docs: DataFrame, text: str = "text", share: float = 0.05) -> Cuts:
    """From which bin on strings count as ``ordered`` and as ``random``.

    Covers the candidates of all rows of ``docs``.  Of the strings called ordered at
    most ``share`` are expected to be random, and of those called random at most
    ``share`` to be names.  The result has two entries at most per encoding and
    length class (fewer than 600).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                rows = [(judgement, code, size, bin_) for t in piece.column(0).to_pylist() if t and RUN.search(t)
                        for *_, code, size, ordered, random in candidates(t, known_spans(t))
                        for judgement, bin_ in (("ordered", ordered), ("random", random))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["judgement", "code", "size", "bin"])

    group = ["judgement", "code", "size"]
    bins = docs.select(text).mapInArrow(count, "judgement string, code string, size long, bin long") \
        .groupBy(*group, "bin").agg(F.count("*").alias("n"))
    alike = Window.partitionBy(*group)
    cut = bins.withColumn("beyond", F.sum("n").over(alike.orderBy(F.desc("bin")))) \
        .withColumn("all", F.sum("n").over(alike)) \
        .where(F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE) * F.col("all") <= share * F.col("beyond")) \
        .groupBy(*group).agg(F.min("bin").alias("bin"))
    return {(r.judgement, r.code, r.size): r.bin for r in cut.collect()}


def all_spans(text: str | None, cuts: Cuts) -> list[tuple[int, int, int]]:
    """Known and random-looking spans of one text as ``(start, kind number, end)``."""
    known = known_spans(text or "")
    if not text or not RUN.search(text):
        return known
    never = MOST_BINS + 1
    return sorted(known + [(start, 3, end) for start, end, code, size, ordered, random in candidates(text, known)
                           if ordered < cuts.get(("ordered", code, size), never)
                           and random >= cuts.get(("random", code, size), never)])


def find_secrets(docs: DataFrame, text: str = "text", share: float = 0.05) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (exclusive, in characters) of each secret.

    Spans are ordered by start, then by kind as in :data:`KINDS`.  A null or
    empty text has none.  Rows, repeated ones too, are judged each on its own.
    """
    cuts = judged_cuts(docs, text, share)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t, cuts)]
                          for t in texts.to_pylist()],
                         pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return add_columns(docs, text, [FOUND], compute)


def mask_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", share: float = 0.05) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping spans are replaced as one.  A null text stays null.
    """
    cuts = judged_cuts(docs, text, share)

    def masked(value: str | None) -> str | None:
        done, out = 0, []
        for start, _, end in all_spans(value, cuts):
            if start >= done:
                out += [value[done:start], mark]
            done = max(done, end)
        return "".join(out) + value[done:] if out else value

    field = T.StructField(text, T.StringType())
    return add_columns(docs, text, [field],
                       lambda texts: [pa.array(map(masked, texts.to_pylist()), pa.string())]).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

