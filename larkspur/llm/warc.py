"""WARC archives whose records are compressed one by one with a shared dictionary.

Each task writes one archive.  It trains a Zstandard dictionary from its first
records, stores it in a leading skippable frame, and compresses every record
to a frame of its own, so that any record can be read with the dictionary
alone.  A payload that was archived before becomes a ``revisit`` record, which
names the first record instead of repeating the payload.

Archives go through Spark's text writer, whose commit protocol copes with
lost and repeated tasks on any file system.  The writer ends each row with a
separator; an empty skippable frame serves as one, which readers pass over.

Odd input: a null payload is an empty one; a null URL gives a record without
a target; a null page id gives a record that cannot be referred to.  Of rows
that share both page id and payload, all are responses.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import materialize
from larkspur.session import new_output_path
from larkspur.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame; all its bytes are plain characters.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)

DICTIONARY_BYTES = 64 << 10
#: Bytes of records that a task holds back to train its dictionary.
TRAINING_BYTES = 4 << 20
#: Smaller payloads are always stored.
LEAST_REVISIT_BYTES = 100


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record where ``refers_to`` names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {page_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%''')}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {page_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if refers_to is not None else http + payload
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def archive_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained from ``records``, or their first bytes where they are too few to train."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 10)), records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_frames(records: Iterator[bytes], level: int = 3) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, then one for each record."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not held:
        return
    dictionary = archive_dictionary(held)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, held)
    yield from map(compressor.compress, records)


def read_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the HTTP message of every record of one archive."""
    if not content:
        return
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with its dictionary")
    stored = content[8:8 + size]
    trained = stored[:4] == struct.pack("<I", 0xEC30A437)
    dictionary = zstandard.ZstdCompressionDict(stored, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
    source = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(content, read_across_frames=True)
    reader = io.BufferedReader(source, 1 << 20)
    while reader.readline():  # the version
        headers = {}
        while line := reader.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            headers[name] = value
        block = reader.read(int(headers["Content-Length"]))
        reader.read(4)
        yield headers, block


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as archives below ``path``, a new folder."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    large = F.octet_length(payload) >= LEAST_REVISIT_BYTES
    pages = pages.select("page_id", "url", payload.alias("payload"), F.when(large, F.sha2(payload, 256)).alias("digest"))
    copies = (
        pages.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    )
    copies = materialize(copies, "repeated-payloads")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first_id")), F.col("first_id"))
    rows = pages.join(copies, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(page_id.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)
            for batch in batches for page_id, url, payload, first in zip(*batch.columns)
        )
        for frame in archive_frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    frames = rows.mapInArrow(archive, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: page, payload size and digest, type, and what it refers to.

    The digest of a stored payload is taken from the payload itself.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in read_archive(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stored = headers["WARC-Type"] == "response"
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = hashlib.sha256(payload).hexdigest() if stored else headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], page(headers.get("WARC-Refers-To"))))
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all crawled pages as archives, and list their records as read back."""
    path = new_output_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path)
