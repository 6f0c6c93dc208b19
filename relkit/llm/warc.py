"""WARC archives of Zstandard records that share a dictionary.

Each archive starts with a skippable frame that holds a dictionary built from the
archive's own records. Every record after it is a frame of its own, compressed with that
dictionary, so one record can be read without the others. Spark's text writer puts the
frames into files and commits them, so archives can go to any store that Spark writes to,
and a task that is lost leaves nothing behind. The writer needs a separator after each row:
an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from relkit.llm.scale import small_enough
from relkit.sources.workspace import job_folder, materialized

DICTIONARY_MAGIC = 0x184D2A5D
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-row:"


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _one_line(text: str | None) -> str | None:
    return None if text is None else "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in text)


def warc_record(row_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """One response or revisit record. A revisit leaves the payload out."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                     "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if row_id is None else row_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    })
    return head + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(size, samples, level=3)
    except zstandard.ZstdError:  # too few or too small to train on: their text itself
        return zstandard.ZstdCompressionDict(b"".join(samples)[-size:].ljust(8, b" "),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(date: str, dictionary_bytes: int, sample_bytes: int, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        compress, held = None, 0

        def begin() -> list[bytes]:
            nonlocal compress
            dictionary = _dictionary([x[:1 << 16] for x in waiting], dictionary_bytes)
            compress = zstandard.ZstdCompressor(level=level, dict_data=dictionary).compress
            content = dictionary.as_bytes()
            return [struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content,
                    *map(compress, waiting)]

        for batch in batches:
            columns = [batch.column(k) for k in ("id", "url", "payload", "refers_to")]
            out = []
            for k in range(batch.num_rows):
                record = warc_record(*(c[k].as_py() for c in columns), date)
                if compress:
                    out.append(compress(record))
                    continue
                waiting.append(record)
                held += len(record)
                if held >= sample_bytes:
                    out, waiting = begin(), []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(begin(), pa.binary())], ["frame"])
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 0,
                   written_at: datetime | None = None, dictionary_bytes: int = 1 << 16,
                   sample_bytes: int = 1 << 21, level: int = 3) -> str:
    """Write a record per row to new archives in ``folder``, one for each partition.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest id becomes a response and the others revisit it; shorter payloads are all
    responses. Each archive's dictionary is built from its first ``sample_bytes`` of
    records.

    A null payload counts as empty. A row with a null id is always a response. Rows that
    repeat the smallest id with the same payload are responses too. A null address leaves
    the field out. No rows give archives without records. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    known = materialized(rows.where(F.length("payload") >= revisit_bytes).where("id is not null")
                         .select("id", "digest"), "payload-digests")
    repeated = materialized(known.groupBy("digest").agg(F.min("id").alias("refers_to"),
                                                        F.count("*").alias("copies"))
                            .where("copies > 1").drop("copies"), "repeated-payloads")
    revisits = materialized(known.join(repeated, "digest").where("id != refers_to").distinct(), "revisits")
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.join(small_enough(revisits), ["id", "digest"], "left")
     .select("id", "url", "payload", "refers_to")
     .mapInArrow(_frames(date, dictionary_bytes, sample_bytes, level), "frame binary")
     .select(F.col("frame").cast("string"))
     .write.option("lineSep", _SEPARATOR).text(folder))
    _name_archives(pages.sparkSession, folder)
    return folder


def _name_archives(spark: SparkSession, folder: str) -> None:
    """Give the files that the text writer made the ending that archive readers look for."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in files.listStatus(path(folder)):
        name = file.getPath().getName()
        if name.startswith("part-") and name.endswith(".txt"):
            files.rename(file.getPath(), path(folder, name.removesuffix(".txt") + ".warc.zst"))


def _fields(stream: io.BufferedReader) -> tuple[str, dict[str, str]]:
    first, fields = stream.readline().decode().strip(), {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return first, fields


def _row_id(field: str | None) -> int | None:
    text = (field or "").strip("<>").removeprefix(_ID)
    return int(text) if text else None


def records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, in order."""
    if len(archive) < 8:
        return
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size]) if magic == DICTIONARY_MAGIC else None
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
            archive, read_across_frames=True) as plain:
        stream = io.BufferedReader(plain, 1 << 16)
        while True:
            version, head = _fields(stream)
            if not version:
                return
            block = stream.read(int(head["content-length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = head["warc-type"] == "revisit"
            length = int(http.lower().rpartition(b"content-length:")[2].split()[0])
            digest = (head["warc-payload-digest"].removeprefix("sha1:") if revisit
                      else base64.b32encode(hashlib.sha1(payload).digest()).decode())
            yield {"id": _row_id(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                   "payload_bytes": length if revisit else len(payload), "payload_digest": digest,
                   "record_type": head["warc-type"], "refers_to": _row_id(head.get("warc-refers-to")),
                   "payload": None if revisit else payload}


_READ = pa.schema([("id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64()), ("payload", pa.binary())])


def _parse(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                held: list[dict] = []
                size = 0
                for record in records(archive.as_buffer().to_pybytes()):
                    if not with_payload:
                        record["payload"] = None
                    held.append(record)
                    size += 1000 + len(record["payload"] or b"")
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, _READ)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _READ)
    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """A row per record of the archives in ``folder``.

    A response's size and digest are those of the payload as read; a revisit's are those
    that it states for the payload it refers to.
    """
    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(_parse(with_payload),
                        "id long, url string, payload_bytes long, payload_digest string, "
                        "record_type string, refers_to long, payload binary"))


def archived_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    folder = write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), job_folder(spark, "archives"))
    return read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
