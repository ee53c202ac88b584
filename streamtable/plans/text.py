"""Text lines: statistics, word counts and relays.

Text lines are keyless records on two topics (a feed of long generated texts
and short chat lines).  Values are read as UTF-8.  The jobs count words in
three ways (see :mod:`streamtable.functions.text`), form numbers from digits,
and keep running word counts and sums as streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.config import work_folder
from streamtable.functions import text as X
from streamtable.operators.tables import latest_by_key
from streamtable.plans.common import table_path, topic_text
from streamtable.sources.offsets import OFFSETS_PER_TRIGGER, read_offsets_stream
from streamtable.sources.sinks import topic_records, write_topic
from streamtable.sources.topics import with_text
from streamtable.streaming.runner import emitted, last_result, run_batches, run_file_sink

RECORD = ["topic", "partition", "offset"]


def text_stream(spark: SparkSession, data_dir: str, offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """Text-line records in the order of their offsets, each once, value as ``value_text``."""
    return with_text(read_offsets_stream(spark, table_path(data_dir, "text_lines"), limit=offsets_per_trigger))


def words(lines: DataFrame) -> DataFrame:
    """One row per space-separated piece of each non-null line."""
    return lines.select(F.explode(X.split_words(F.col("value_text"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").count()


def line_statistics(lines: DataFrame) -> DataFrame:
    t = F.col("value_text")
    return lines.select(*RECORD, X.words_trimmed(t).alias("words_trimmed"),
                        X.words_untrimmed(t).alias("words_untrimmed"),
                        X.digits_number(t).alias("digits"), X.distinct_vowels(t).alias("vowels"))


# ----------------------------------------------------------------- jobs


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values turned from bytes into text and back into bytes."""
    rec = topic_text(spark, data_dir, "text_lines")
    return rec.select(*RECORD, F.col("value_text").alias("text"),
                      F.encode(F.col("value_text"), "UTF-8").alias("bytes"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated piece of each line, with its position."""
    rec = topic_text(spark, data_dir, "text_lines")
    return rec.select(*RECORD, F.posexplode(X.split_words(F.col("value_text")))).select(
        *RECORD, F.col("pos").cast("int").alias("pos"), F.col("col").alias("word"))


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: trimmed and untrimmed word counts, digit number, distinct vowels."""
    return line_statistics(topic_text(spark, data_dir, "text_lines"))


def _published(spark: SparkSession, out: DataFrame, topic: str, keyed: bool, name: str) -> DataFrame:
    """Writes ``out`` as records of ``topic`` and reads them back.

    The source record's id travels next to each written record, so the result
    is read from the topic rather than computed a second time.
    """
    src = out.select(*[F.col(c).alias("src_" + c) for c in RECORD], "*")
    records = topic_records(src, topic, F.col("key") if keyed else None, F.col("value"),
                            F.col("timestamp"), keep=["src_" + c for c in RECORD])
    folder = work_folder(spark, name)
    write_topic(records, folder)
    back = spark.read.parquet(folder)
    cols = [F.col("src_" + c).alias(c) for c in RECORD]
    if keyed:
        cols.append(F.col("key").cast("string").alias("key"))
    return back.select(*cols, F.col("value").cast("string").alias("value"))


def word_count_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message keyed by its trimmed word count, valued ``<count> -> <text>``,
    written to the destination topic folder."""
    rec = topic_text(spark, data_dir, "text_lines")
    key = X.words_trimmed(F.col("value_text")).cast("string")
    out = rec.select(*RECORD, "timestamp", key.alias("key"),
                     F.concat(key, F.lit(" -> "), F.col("value_text")).alias("value"))
    return _published(spark, out, "word-count-annotated", True, "word_count_annotate")


def word_count_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message replaced by its untrimmed word count as text, keyless,
    written to the destination topic folder."""
    rec = topic_text(spark, data_dir, "text_lines")
    value = X.words_untrimmed(F.col("value_text")).cast("string")
    out = rec.select(*RECORD, "timestamp", value.alias("value"))
    return _published(spark, out, "word-count-relay", False, "word_count_relay")


def word_frequency(spark: SparkSession, data_dir: str,
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """Running count of every word, as the final complete-mode result."""
    folder = work_folder(spark, "word_frequency")
    run = run_batches(word_counts(text_stream(spark, data_dir, offsets_per_trigger)), folder + "/out",
                      folder + "/checkpoint", mode="complete", until_idle=True)
    return last_result(spark, run)


def word_frequency_updates(spark: SparkSession, data_dir: str,
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """The word count in update mode, folded: the last emitted count per word."""
    folder = work_folder(spark, "word_frequency_updates")
    run = run_batches(word_counts(text_stream(spark, data_dir, offsets_per_trigger)), folder + "/out",
                      folder + "/checkpoint", mode="update", until_idle=True)
    return latest_by_key(emitted(spark, run), ["word"], ["_epoch"], ["count"])


def running_digit_sum(spark: SparkSession, data_dir: str,
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """One global running sum of each line's digit number (complete mode)."""
    lines = text_stream(spark, data_dir, offsets_per_trigger)
    total = lines.agg(F.sum(X.digits_number(F.col("value_text"))).alias("value"))
    folder = work_folder(spark, "running_digit_sum")
    run = run_batches(total, folder + "/out", folder + "/checkpoint", mode="complete", until_idle=True)
    return last_result(spark, run)


def line_vowel_stream(spark: SparkSession, data_dir: str,
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """Each text line with its count of distinct lower-case vowels, as an
    append-mode stream written by a file sink."""
    lines = text_stream(spark, data_dir, offsets_per_trigger)
    out = lines.select(*RECORD, F.col("value_text").alias("value"),
                       X.distinct_vowels(F.col("value_text")).alias("letters_count"))
    folder = work_folder(spark, "line_vowel_stream")
    run_file_sink(out, "parquet", folder + "/out", folder + "/checkpoint", until_idle=True)
    return spark.read.parquet(folder + "/out")


def line_stream_scan(spark: SparkSession, data_dir: str,
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """Text lines read as a stream of one text column, written by a file sink."""
    lines = text_stream(spark, data_dir, offsets_per_trigger).select(*RECORD, F.col("value_text").alias("value"))
    folder = work_folder(spark, "line_stream_scan")
    run_file_sink(lines, "parquet", folder + "/out", folder + "/checkpoint", until_idle=True)
    return spark.read.parquet(folder + "/out")
