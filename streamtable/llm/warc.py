"""Web archives of individually compressed records that share a dictionary.

Every output file is one archive.  Its first frame is a skippable one holding a
Zstandard dictionary built from records of that file; each record then is a
frame of its own, compressed with the dictionary, so single records can be read
without the rest and still profit from what they have in common.

Spark's own text writer puts the frames into files, on any storage and with its
usual commit protocol.  The line separator is an empty skippable frame, which
readers of the format pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.config import work_folder

#: Skippable frames begin with one of 16 magic numbers and the size that follows.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

#: Bytes of records from which a file's dictionary is built, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 65_536
#: Shorter payloads are always stored whole.
SHORTEST_REVISIT = 100

RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")


def record(key: int | None, url: str | None, payload: bytes, size: int, digest: str, original: int | None,
           date: str) -> bytes:
    """One archive record; ``original`` names the record that holds the payload, if not this one."""
    urn = f"urn:x-page:{key if key is not None else 'null'}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + payload if original is None else http
    head = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<{urn}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%-._~") if url else urn,
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        head |= {"WARC-Refers-To": f"<urn:x-page:{original}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, then a frame for every record."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    try:
        shared = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:  # too few records: their own bytes serve as dictionary
        shared = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES],
                                               dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = shared.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    shared.precompute_compress(level=3)
    packer = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True)
    for r in sample:
        yield packer.compress(r)
    for r in records:
        yield packer.compress(r)


def unpacked(archive: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and HTTP payload of every record of an archive."""
    at, reader = 0, None
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & ~0xF == 0x184D2A50:
            if magic == DICTIONARY_MAGIC:
                shared = zstandard.ZstdCompressionDict(bytes(archive[at + 8:at + 8 + size]))
                reader = zstandard.ZstdDecompressor(dict_data=shared)
            at += 8 + size
            continue
        frame = (reader or zstandard.ZstdDecompressor()).decompressobj()
        text, fed = b"", at
        while not frame.eof:
            step = archive[fed:fed + 65_536]
            text += frame.decompress(step)
            fed += len(step)
        at = fed - len(frame.unused_data)
        head, _, block = text.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        fields["payload_bytes"] = http.rpartition(b"Content-Length: ")[2].decode()
        yield fields, payload


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> None:
    """Writes one record per row of ``pages`` to archives in ``folder``.

    Of rows with equal payloads of at least :data:`SHORTEST_REVISIT` bytes, the
    one with the smallest key holds the payload and the others refer to it;
    repeated rows with that key each hold it.  A null payload counts as empty.
    Rows with a null key hold their payload unless another row has it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")).alias("payload")) \
        .withColumn("size", F.length("payload").cast("long")).withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.col("size") >= SHORTEST_REVISIT).groupBy("digest") \
        .agg(F.min("key").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null") \
        .select("digest", "original")
    other = F.when(~F.col("key").eqNullSafe(F.col("original")), F.col("original"))
    rows = rows.join(first, "digest", "left").withColumn("original", other) \
        .select("key", "url", F.when(F.col("original").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
                "size", "digest", "original")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield record(*(c[i].as_py() for c in batch.columns), date)

        held, size = [], 0
        for frame in frames(records()):
            held.append(frame)
            size += len(frame)
            if size >= SAMPLE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["frame"])

    rows.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string")) \
        .write.option("lineSep", SEPARATOR).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, payload digests checked.

    ``refers_to`` is the key of the record that holds a revisit's payload.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(urn: str | None) -> int | None:
            tail = (urn or "null").strip("<>").rpartition(":")[2]
            return None if tail == "null" else int(tail)

        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, payload in unpacked(memoryview(content.as_buffer())):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not fit its digest")
                    rows.append((number(fields["WARC-Record-ID"]), int(fields["payload_bytes"]), digest,
                                 fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=[x.split()[0] for x in RECORDS.split(", ")])

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(unpack, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, then lists the records read back from the archives."""
    folder = work_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
