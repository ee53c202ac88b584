"""Builders for small topic tables written the way the jobs read them."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)

ENVELOPE = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                      ("partition", pa.int32()), ("offset", pa.int64()),
                      ("timestamp", pa.timestamp("us", tz="UTC"))])


def at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def record(topic, partition, offset, ms, value, key=None) -> dict:
    enc = (lambda v: v.encode("utf-8") if isinstance(v, str) else v)
    return {"key": enc(key), "value": enc(value), "topic": topic, "partition": partition,
            "offset": offset, "timestamp": at(ms)}


def write_topic_table(folder: str, name: str, records: list[dict], segments: int = 1) -> str:
    """Writes records as table ``name`` in ``folder``: one parquet file, or a
    folder of ``segments`` files in list order (each written after the last,
    so a file stream meets them in that order)."""
    path = os.path.join(folder, f"{name}.parquet")
    table = pa.Table.from_pylist(records, schema=ENVELOPE)
    if segments == 1:
        pq.write_table(table, path)
        return path
    os.makedirs(path, exist_ok=True)
    size = -(-len(records) // segments)
    for i in range(segments):
        pq.write_table(table.slice(i * size, size), os.path.join(path, f"part-{i:05d}.parquet"))
        time.sleep(0.02)
    return path


def write_plain_table(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    return path
