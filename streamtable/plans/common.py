"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtable.sources.topics import distinct_records, read_topic, with_text


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic_text(spark: SparkSession, data_dir: str, name: str, distinct: bool = True) -> DataFrame:
    """Records of a topic dump, with key and value as UTF-8 text.

    ``distinct`` drops copies of a record.  Jobs that only keep the latest
    version per key pass ``False``: copies are identical, so they cannot
    change which version wins, and the shuffle is saved.
    """
    rec = read_topic(spark, table_path(data_dir, name))
    return with_text(distinct_records(rec) if distinct else rec)
