"""Removes every byte string of a given length that has occurred before.

The strings of ``size`` bytes at all positions are grouped by hashes in three
passes; what is then still together is a repeated string.

* The first pass hashes the content of an anchor: of every ``size`` bytes, a
  position chosen by content alone, so equal strings have equal anchors.
  Strings whose anchor occurs once are done after that pass.
* The second hashes all that strings with this anchor can hold.  Where it is
  equal, all those strings are equal, and one row stands for all of them.
* The third hashes the whole string.  Only strings near the ends of repeated
  passages get that far.

A group's first member is the occurrence that stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtable.llm.jaccard import BASE, BYTE, INVERSE, mix
from streamtable.llm.tables import pieces, split, stored, stored_parts

#: Another random number per byte, so that strings are told apart by 128 bits.
OTHER = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
#: Unlike words, strings are compared as they stand.
EXACT = BYTE.copy()
EXACT[65:91] = np.random.default_rng(13).integers(1, 2**63, 26, np.uint64)


@cache
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` powers of the hash's base and of its inverse."""
    both = np.ones((2, length), np.uint64)
    both[0, 1:], both[1, 1:] = BASE, INVERSE
    return tuple(np.cumprod(both, axis=1))


def running_sums(raw: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which :func:`span_hashes` takes the hash of any span, and what shifts it to the start."""
    # Lengths are rounded up, so that few tables of powers are kept.
    power, inverse = powers(1 << len(raw).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(table[raw] * power[:len(raw)], out=sums[1:])
    return sums, inverse


def span_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end."""
    return mix((sums[0][ends] - sums[0][starts]) * sums[1][starts])


def string_hashes(raw: np.ndarray, size: int, table: np.ndarray) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    (sums, inverse), n = running_sums(raw, table), max(len(raw) - size + 1, 0)
    return mix((sums[size:size + n] - sums[:n]) * inverse[:n])


def sliding(x: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values."""
    pick, have = (np.minimum if least else np.maximum), 1
    while have < width:
        step = min(have, width - have)
        x, have = pick(x[:-step], x[step:]), have + step
    return x


def anchors(raw: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors and their hashes.  Each string holds one anchor or more."""
    gram = size // 2
    codes, width = string_hashes(raw, gram, EXACT), size - gram + 1
    if len(raw) < size:
        return np.zeros(0, np.int64), codes[:0]
    least = sliding(codes, width, True)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, False) == codes)
    return at, codes[at]


def surroundings(raw: np.ndarray, size: int, at: np.ndarray) -> np.ndarray:
    """Hashes of all that the strings with the anchors at these positions hold."""
    width = size - size // 2 + 1
    start, end = np.maximum(at - width + 1, 0), np.minimum(at + size, len(raw))
    # At the ends of a text fewer strings hold the anchor, so the extents count too.
    extents = ((at - start) * (size + 1) + end - at).astype(np.uint64)
    return mix(span_hashes(running_sums(raw, OTHER), start, end) + mix(extents))


def uncut(raw: np.ndarray, size: int, at: np.ndarray) -> np.ndarray:
    """Marks the strings whose own anchor equals one of those at these positions."""
    codes = string_hashes(raw, size // 2, EXACT)
    own = sliding(codes, size - size // 2 + 1, True)
    # Neighbouring strings mostly share their anchor, which is looked up once.
    new = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
    return np.repeat(np.isin(own[new], codes[at]), np.diff(new, append=len(own)))


def strings_around(at: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks all strings that hold the anchors at these positions."""
    n = max(length - size + 1, 0)
    first, last = np.maximum(at - (size - size // 2), 0), np.minimum(at + 1, n)
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1))[:n] > 0


def covered(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings with these sorted starts."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > size) + 1
    return [(int(part[0]), int(part[-1]) + size) for part in np.split(starts, breaks)]


def raw_texts(texts: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer((t or "").encode("utf-8", "replace"), np.uint8) for t in texts.to_pylist()]


def positions(value: pa.ListScalar) -> np.ndarray:
    """The numbers of a list; none for null."""
    return np.zeros(0, np.int64) if value.values is None else value.values.to_numpy(zero_copy_only=False)


def remove_repeats(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                   size: int = 100) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes``, ``spans``, ``kept`` (bytes that stay).

    A byte goes if some ``size`` bytes that hold it also start earlier: in a text
    with a smaller key, or earlier in the same text.  ``spans`` are the maximal
    removed runs as ``start, end``.  Null texts count as empty.  Texts of equal
    keys are ordered by their hash, and repeated rows are treated alike; rows
    with a null key come last.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("id", F.coalesce("key", F.lit(2**63 - 1))) \
        .withColumn("hash", F.xxhash64("text"))
    # Equal texts share everything: only the first of them is compared.
    first = stored(spark, rows.groupBy("hash").agg(F.min("id").alias("id")), "first-texts")
    unique = rows.join(first.toDF("hash", "first"), "hash").where("id = first").drop("first")

    def found(around: bool) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, "text"):
                    raws = raw_texts(piece.column("text"))
                    at, anchor = zip(*(anchors(raw, size) for raw in raws))
                    codes = pa.array(np.concatenate(anchor).view(np.int64))
                    if not around:
                        yield pa.RecordBatch.from_arrays([codes], names=["anchor"])
                        continue
                    counts = [len(x) for x in at]
                    whole = np.concatenate([surroundings(raw, size, x) for raw, x in zip(raws, at)])
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.repeat(piece.column(c).to_numpy(), counts), pa.int64()) for c in ("id", "hash")),
                         pa.array(np.concatenate(at), pa.int64()), codes, pa.array(whole.view(np.int64))],
                        names=["id", "hash", "at", "anchor", "around"])

        return unique.select("id", "hash", "text").mapInArrow(
            find, "id long, hash long, at long, anchor long, around long" if around else "anchor long")

    again = stored(spark, found(False).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    alive = stored(spark, found(True).join(again, "anchor"), "repeated-anchors")
    groups = stored(spark, alive.groupBy("anchor", "around").agg(F.min(F.struct("id", "hash", "at")).alias("first")), "surroundings")
    differing = groups.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = stored(spark, alive.join(groups, ["anchor", "around"]).where("first <> struct(id, hash, at)")
                      .groupBy("hash").agg(F.collect_set("at").alias("gone")), "repeated")
    unsettled = groups.join(differing, "anchor").select("first.hash", "first.at") \
        .groupBy("hash").agg(F.collect_set("at").alias("at"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                for id_, code, raw, at, gone in zip(piece.column("id").to_pylist(), piece.column("hash").to_pylist(),
                                                    raw_texts(piece.column("text")), piece.column("at"), piece.column("gone")):
                    at, gone = positions(at), positions(gone)
                    starts = np.flatnonzero(uncut(raw, size, at) & ~strings_around(gone, len(raw), size))
                    whole = [span_hashes(running_sums(raw, t), starts, starts + size).view(np.int64) for t in (EXACT, OTHER)]
                    n = len(starts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([id_] * n, pa.int64()), pa.array([code] * n, pa.int64()), pa.array(starts, pa.int64()),
                         *(pa.array(w, pa.int64()) for w in whole)], names=["id", "hash", "start", "a", "b"])

    # The texts, which are large, come last and are shuffled once.
    places = first.toDF("hash", "first").join(unsettled, "hash").join(repeated, "hash", "left")
    suffixes = stored(spark, rows.join(places, "hash").where("id = first").select("id", "hash", "text", "at", "gone").mapInArrow(
        strings, "id long, hash long, start long, a long, b long"), "suffixes")

    def but_first(strings: DataFrame) -> DataFrame:
        # Most strings occur once, so grouping them before the shuffle would not make them fewer.
        # Repeated rows share their place: all of a first row stay.
        place = F.rank().over(Window.partitionBy("a", "b").orderBy("id", "hash", "start"))
        return strings.withColumn("place", place).where("place > 1") \
            .groupBy("hash").agg(F.collect_set("start").alias("starts"))

    later = stored_parts(spark, [but_first(part) for part in split(suffixes, "a")], "later-strings") \
        .groupBy("hash").agg(F.array_sort(F.flatten(F.collect_list("starts"))).alias("starts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                spans, kept, sizes = [], [], []
                for raw, copy, gone, starts in zip(raw_texts(piece.column("text")), piece.column("copy").to_pylist(),
                                                   piece.column("gone"), piece.column("starts")):
                    removed = strings_around(positions(gone), len(raw), size)
                    removed[positions(starts)] = True
                    gone = [(0, len(raw))] if copy and len(raw) >= size else covered(np.flatnonzero(removed), size)
                    ends = [0, *(x for span in gone for x in span), len(raw)]
                    spans.append([{"start": a, "end": b} for a, b in gone])
                    kept.append(b"".join(raw[a:b].tobytes() for a, b in zip(ends[::2], ends[1::2])))
                    sizes.append(len(raw))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("key"), pa.array(sizes, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], names=[key, "n_bytes", "spans", "kept"])

    removed = first.toDF("hash", "first").join(repeated, "hash", "left").join(later, "hash", "left")
    placed = rows.join(removed, "hash", "left") \
        .select("key", "text", (F.col("id") != F.col("first")).alias("copy"), "gone", "starts")
    return placed.mapInArrow(keep, f"`{key}` long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document has occurred before, with a digest of what stays."""
    found = remove_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"),
                                                         lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
