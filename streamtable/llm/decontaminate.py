"""Finds documents that hold passages of benchmark items.

Both sides are fingerprinted by winnowing: of all runs of :data:`GRAM` words in a
window, the one with the smallest hash is kept.  Equal windows keep the same run,
so every shared window shares a fingerprint.  Documents that share one with an
item are then read again and their windows compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.llm.tables import only_result_stays, stored

#: Words of a shared passage, and of the runs that are hashed.
WINDOW, GRAM = 13, 5
WORDS = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Words of ``text``, with A-Z as a-z; none for null."""
    found = F.regexp_extract_all(F.translate(F.col(text), CAPITALS, SMALL), F.lit(WORDS))
    return F.coalesce(found, F.array().cast("array<string>"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def runs(size: Column, width: int) -> Column:
    """Starts, from 1, of all runs of ``width`` in a list of ``size``; none if it is shorter."""
    return F.when(size >= width, F.sequence(F.lit(1), size - width + 1)).otherwise(F.array().cast("array<int>"))


def fingerprints(found: Column) -> Column:
    """Winnowed hashes of a list of at least :data:`WINDOW` words."""
    def winnow(grams: Column) -> Column:
        width = WINDOW - GRAM + 1
        return F.array_distinct(F.transform(runs(F.size(grams), width),
                                            lambda i: F.array_min(F.slice(grams, i, width))))

    def hashed(codes: Column) -> Column:
        return F.transform(runs(F.size(codes), GRAM),
                           lambda i: F.xxhash64(*(F.get(codes, i + (k - 1)) for k in range(GRAM))))

    return bind(bind(F.transform(found, lambda w: F.xxhash64(w)), hashed), winnow)


def every_run(found: Column, sizes: list[int], make: Callable[[Column, int], Column]) -> Column:
    """``make(start, size)`` for every run of the given sizes in a list."""
    def of_size(size: int) -> Column:
        return F.transform(runs(F.size(found), size), lambda start: make(start, size))

    return F.flatten(F.array(*map(of_size, sizes)))


def windows(found: Column, sizes: list[int]) -> Column:
    """``start, size, words`` of every run of the given sizes."""
    return every_run(found, sizes, lambda start, size: F.struct(
        start.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice(found, start, size), " ").alias("words")))


@only_result_stays
def benchmark_hits(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``n_hit``, ``items``, ``contaminated``.

    A window is 13 consecutive words of an item, or all words of a shorter one.
    ``n_hit`` counts the words inside any occurrence of a window, ``items`` lists
    the keys of the items with windows in the document, as sorted text.  A
    document is contaminated if at least a twentieth of its words are hit.  Null
    texts have no words; an item with a null key counts under an empty name.
    Repeated rows are judged each on its own.
    """
    tests = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(item_text).alias("words")) \
        .where(F.size("words") > 0)
    short = sorted(r.n for r in tests.select(F.size("words").alias("n")).where(f"n < {WINDOW}").distinct().collect())

    def prints(found: Column) -> Column:
        long = F.when(F.size(found) >= WINDOW, fingerprints(found)).otherwise(F.array().cast("array<bigint>"))
        if not short:
            return long
        return F.concat(long, every_run(found, short, lambda start, size: F.xxhash64(F.slice(found, start, size))))

    row = F.xxhash64(F.col(key), F.col(text)).alias("row")
    rows = stored(spark, docs.select(F.col(key).alias("id"), row, bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), prints(w).alias("prints"))).alias("x"))
        .select("id", "row", "x.*"), "fingerprints")
    wanted = tests.select(F.explode(bind(F.col("words"), prints)).alias("print")).distinct()
    # Stored, the few rows have a known size, so texts need no shuffle to meet them.
    near = stored(spark, rows.select("row", F.explode("prints").alias("print")).join(wanted, "print", "left_semi")
                  .select("row").distinct(), "suspects")

    long = tests.where(F.size("words") >= WINDOW).select("item", F.explode(windows(F.col("words"), [WINDOW])).alias("x"))
    whole = tests.where(F.size("words") < WINDOW).select("item", F.array_join("words", " ").alias("words"))
    passages = long.select("item", "x.words").union(whole).distinct()
    read = docs.select(row, F.col(text).alias("text")).join(near, "row", "left_semi").dropDuplicates(["row"]) \
        .select("row", F.explode(bind(words("text"), lambda w: windows(w, [WINDOW, *short]))).alias("x"))
    hits = read.select("row", "x.*").join(passages, "words")

    def extend(state: Column, span: Column) -> Column:
        start, end = F.greatest(span["start"], state["end"]), span["start"] + span["size"]
        return F.struct((state["n"] + F.greatest(end - start, F.lit(0))).cast("long").alias("n"),
                        F.greatest(end, state["end"]).alias("end"))

    spans = F.array_sort(F.collect_set(F.struct("start", "size")))
    found = hits.groupBy("row").agg(spans.alias("spans"), F.array_sort(F.collect_set("item")).alias("items")) \
        .select("row", "items", F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
                                            extend, lambda s: s["n"]).alias("n_hit"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select("id", "row", "n_words").join(found, "row", "left").select(
        F.col("id").alias(key), "n_words", hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document that repeats benchmark items, with a digest of the items."""
    found = benchmark_hits(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
