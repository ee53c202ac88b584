"""Groups of documents whose word shingles have a high Jaccard similarity.

Each document's set of shingles is dealt over blocks by shingle hash, one block
more than a similar set may differ in.  Two sets that link therefore agree
entirely in at least one block, and an index from block contents to sets brings
them together; lists of one set are skipped, and so are all positions at which
two sets differ.

Sets that share lists are then compared exactly.  In every list the set that
stands in the most crowded lists, as the source of many near copies does, is
compared first.  Its answers carry over to the sets that it links: those are
already connected and need no comparison with each other.  Only sets that are
still apart are compared further, so the groups are exact and a large group of
near copies costs no more than its number of members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtable.config import temporary_table
from streamtable.llm.tables import connected_components, only_result_stays, pieces, split, stored, stored_parts

BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A random number for every byte; capital and small ASCII letters share one.
BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]
#: Bits of a set's sketch, kept in columns of 64.
BITS = 512
SKETCH = [f"bits_{i}" for i in range(BITS // 64)]
#: Bits of the sketch that pairs must pass before their shingles are compared.
FINE_BITS = 4096
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of each word, split at ASCII white space."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    blank = BLANK[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[True], blank[:-1]]) | edge[:-1]
    after = np.concatenate([blank[1:], [True]]) | edge[1:]
    first, last = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    # A word's hash is a polynomial in its bytes, from running sums over all bytes.
    power = np.full(len(raw), BASE)
    power[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[raw] * np.cumprod(power))])
    power[1:] = INVERSE
    words = (sums[last] - sums[first]) * np.cumprod(power)[first]
    return np.searchsorted(ends, first, "right") - 1, mix(words + (last - first).astype(np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of each distinct shingle, ordered by both.

    A text of fewer than ``size`` words has all of them as its only shingle.
    """
    text, words = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    left = starts[text] + counts[text] - np.arange(len(words))
    short = counts[text] < size
    hashes, used = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for step in range(min(size, len(words))):
        there = np.flatnonzero(left > step)
        hashes[there] = mix(hashes[there] * BASE + words[there + step])
        used[there] += np.uint64(1)
    keep = (left >= size) | short & (left == counts[text])
    text, hashes = text[keep], mix(hashes[keep] + used[keep])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest set size, number of blocks and most differences of each class.

    Linked sets lie in the same class or in neighbouring ones; the blocks are at
    least one more than the elements in which two such sets can differ.  Spare
    blocks make up for those that the smallest sets are likely to leave empty.
    """
    lows = [1]
    while lows[-1] <= largest:
        lows.append(lows[-1] * 100 // percent + 1)
    lows.append(lows[-1] * 100 // percent + 1)
    lows = np.array(lows, np.int64)
    differ = 2 * (lows[1:] - 1) * (100 - percent) // (100 + percent)
    smallest = np.concatenate([lows[:1], lows[:-2]])
    spare = 2 * (differ + 1) * np.exp(-smallest / (differ + 1))
    return lows[:-1], differ + 1 + np.where(differ > 0, spare, 0).astype(np.int64), differ


def lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def set_hashes(text: np.ndarray, shingles: np.ndarray, rows: int) -> np.ndarray:
    """Hash of each text's set of shingles."""
    whole = np.zeros(rows, np.uint64)
    np.add.at(whole, text, mix(shingles ^ BASE))
    return whole.view(np.int64)


def block_index(texts: pa.Array, size: int, percent: int) -> list[pa.Array]:
    """Per text: set size, hash of the set, hashes of its blocks' contents, and its sketches."""
    text, shingles = shingle_sets(texts, size)
    counts = np.bincount(text, minlength=len(texts))
    lows, blocks, differ = size_classes(percent, int(counts.max(initial=1)))
    owner, keys = [], []
    for step in (0, 1):
        kind = np.searchsorted(lows, np.maximum(counts, 1), "right") - 1 + step
        # With a single block only equal sets link, and those are found by their hash.
        parts = np.where((blocks[kind] > 1) & (counts > 0), blocks[kind], 0)
        start = np.cumsum(parts) - parts
        content = np.zeros(parts.sum(), np.uint64)
        some = parts[text] > 0
        at = start[text[some]] + (shingles[some] % parts[text[some]].astype(np.uint64)).astype(np.int64)
        np.add.at(content, at, mix(shingles[some]))
        own = np.repeat(np.arange(len(texts)), parts)
        place = (np.arange(len(own)) - start[own]).astype(np.uint64)
        # A set that fills more blocks than can differ agrees with each similar set in a
        # filled one.  Only other sets need their empty blocks, which unrelated sets share.
        filled = np.zeros(len(own), bool)
        filled[at] = True
        needed = filled | (np.bincount(own[filled], minlength=len(texts)) <= differ[kind])[own]
        owner.append(own[needed])
        keys.append(mix(content + mix(place * BASE + kind[own].astype(np.uint64)))[needed])
    owner, keys = np.concatenate(owner), np.concatenate(keys)
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    fine = parity_bits(text, shingles, len(texts))
    # The bits of a short sketch are those of the fine one, folded.
    sketch = np.bitwise_xor.reduce(fine.reshape(len(texts), -1, len(SKETCH)), axis=1)
    return [pa.array(counts, pa.int64()), pa.array(set_hashes(text, shingles, len(texts)), pa.int64()),
            lists(ends, keys[np.argsort(owner, kind="stable")]),
            lists(np.arange(len(fine) + 1) * fine.shape[1], fine.ravel()), *map(pa.array, np.ascontiguousarray(sketch.T))]


def parity_bits(owner: np.ndarray, shingles: np.ndarray, rows: int) -> np.ndarray:
    """Per set, :data:`FINE_BITS` bits that each flip with every shingle dealt to them, in rows of 64-bit numbers.

    Two sets differ in at least as many shingles as their bits do.
    """
    places = FINE_BITS * owner + (mix(shingles ^ INVERSE) % np.uint64(FINE_BITS)).astype(np.int64)
    flips = np.zeros(FINE_BITS * rows, np.uint8)
    np.add.at(flips, places, np.uint8(1))
    return np.packbits(flips & np.uint8(1)).view(np.int64).reshape(rows, FINE_BITS // 64)


@only_result_stays
def similar_documents(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                      size: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id``.

    Two documents link when the intersection of their sets of ``size``-word
    shingles is at least ``percent`` hundredths of the union.  Words are split at
    ASCII white space and A-Z count as a-z.  ``component_id`` is the smallest key
    that links reach.  Texts that are null or without words, and rows with a null
    key, link with nothing.  Rows that share a key are compared each on its own.
    Shingles and sets are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    bits = ["fine", *SKETCH]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([piece.column(0), *block_index(piece.column(1), size, percent)],
                                                 names=["id", "n", "set", "keys", *bits])

    # Windows shuffle the postings once; joins with figures of each key would do so twice.
    same_key = Window.partitionBy("key")

    def shared(postings: DataFrame) -> DataFrame:
        return postings.select("*", F.min("set").over(same_key).alias("low"), F.max("set").over(same_key).alias("high")) \
            .where("low <> high").select("key", "set", "n").distinct().withColumn("crowd", F.count("*").over(same_key))

    indexed = rows.mapInArrow(index, "id long, n long, set long, keys array<long>, fine array<long>, "
                              + ", ".join(f"{b} long" for b in SKETCH))
    with temporary_table(spark, indexed, "block-index") as blocks:
        sets = stored(spark, blocks.select("id", "n", "set"), "sets")
        named = blocks.where("id is not null and n > 0")
        postings = named.select(F.explode("keys").alias("key"), "set", "n")
        postings = stored_parts(spark, [shared(part) for part in split(postings, "key")], "shared-blocks")
        weights = stored(spark, postings.groupBy("set").agg(F.sum("crowd").alias("weight")), "weights")
        sketches = stored(spark, named.join(weights, "set", "left_semi").select("set", *bits).dropDuplicates(["set"]), "sketches")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                owner, found = shingle_sets(piece.column("text"), size)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=piece.num_rows))])
                yield pa.RecordBatch.from_arrays([pa.array(set_hashes(owner, found, piece.num_rows)), lists(ends, found)],
                                                 names=["set", "shingles"])

    def contents(pairs: DataFrame) -> DataFrame:
        """Shingles of the sets in ``pairs``, read again from one text each."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        one_each = stored(spark, sets.where("id is not null").join(wanted, "set").groupBy("set")
                          .agg(F.min("id").alias("id")), "wanted-sets")
        texts = rows.join(one_each.select("id").distinct(), "id", "left_semi").select("text")
        # Other texts may stand under the same key.
        return stored(spark, texts.mapInArrow(shingles, "set long, shingles array<long>")
                      .join(one_each.select("set"), "set", "left_semi").dropDuplicates(["set"]), "shingles")

    @only_result_stays
    def linked(spark: SparkSession, pairs: DataFrame) -> DataFrame:
        alike = stored(spark, pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").distinct(), "pairs")
        # Sketches are much smaller than sets, and few pairs that pass them do not link.
        bits_a, bits_b = (sketches.select("set", "fine").toDF(side, f"fine_{side}") for side in ("a", "b"))
        differ = F.aggregate(F.zip_with("fine_a", "fine_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
        near = stored(spark, alike.join(bits_a, "a").join(bits_b, "b")
                      .where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                      .select(alike.columns), "near-pairs")
        content = contents(near)
        left, right = (content.select("set", "shingles").toDF(*names) for names in (("a", "left"), ("b", "right")))
        common = F.size(F.array_intersect("left", "right"))
        # Each side's shingles are shuffled once, a part at a time.
        half = stored_parts(spark, [some.join(theirs, "a") for some, theirs in zip(split(near, "a"), split(left, "a"))], "half-pairs")
        return stored_parts(spark, [
            some.join(theirs, "b").where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")
            for some, theirs in zip(split(half, "b"), split(right, "b"))], "links")

    leader = F.max(F.struct("weight", "set", "n")).over(same_key)
    first = linked(spark, postings.join(weights, "set").select("set", "n", leader.alias("leader"))
                   .selectExpr("leader.set as a", "set as b", "leader.n as n_a", "n as n_b").where("a <> b"))
    groups = connected_components(spark, first)

    placed = postings.join(groups.toDF("set", "group"), "set", "left").select("key", "set", "n", "group") \
        .withColumn("group", F.coalesce("group", "set"))
    apart = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    placed = stored(spark, placed.join(apart.select("key"), "key").join(sketches.drop("fine"), "set")
                    .select("key", "set", "n", "group", *SKETCH), "apart")
    main = placed.groupBy("key", "group").agg(F.count("*").alias("size")).groupBy("key") \
        .agg(F.max(F.struct("size", "group")).alias("main")).select("key", "main.group").toDF("key", "main")
    outside = placed.join(main, "key").where("group <> main").drop("main") \
        .toDF("key", "a", "n_a", "group_a", *(f"{b}_a" for b in SKETCH))
    # Only pairs whose sketches leave room for a link are compared in full.
    differ = " + ".join(f"bit_count({b}_a ^ {b})" for b in SKETCH)
    rest = outside.join(placed.withColumnsRenamed({"set": "b", "n": "n_b", "group": "group_b"}), "key") \
        .where(f"group_a <> group_b and {100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)")
    more = linked(spark, rest.select("a", "b", "n_a", "n_b"))
    if not more.isEmpty():
        groups = connected_components(spark, first.union(more))

    every = sets.select("id", "n", "set").join(groups.toDF("set", "group"), "set", "left") \
        .withColumn("group", F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.coalesce("group", "set")))
    smallest = every.where("group is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    return every.join(smallest, "group", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups over all documents."""
    return similar_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
