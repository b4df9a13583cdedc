"""Write web pages to WARC archives compressed with Zstandard, and read such archives.

An archive holds one Zstandard frame for each record.  A dictionary shared by its records
stands in front, in a skippable frame.  Spark's own text writer puts the files in place, so
any file system that Spark writes to will do and a task that is run again leaves no
partial file; the line separator is an empty skippable frame, which readers pass over.

Pages with equal content are stored once: the page with the largest id is the ``response``,
the others are ``revisit`` records that name it.

Edge cases: a page without content has an empty payload.  Short payloads are never revisits.
Pages without an id are stored as responses.  Repeated rows with one id and equal content
are all responses.  An archive folder without files has no records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
# An empty skippable frame: its magic number and a length of zero.
SEPARATOR = "P*M\x18\0\0\0\0"
RECORD_URN = "urn:page:"
RECORD_COLUMNS = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
# An archive's dictionary is trained on its first records, up to so many and so many bytes.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 4 << 20, 64 << 10


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` (``id``, ``uri``, ``payload``) with ``payload_digest`` (SHA-1, hex), ``payload_bytes`` and ``refers_to``."""
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    originals = (
        pages.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    known = pages.join(originals, "payload_digest", "left")
    return known.withColumn("refers_to", F.when(F.col("id") < F.col("original"), F.col("original"))).drop("original")


def format_record(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: an HTTP answer with its payload, or for a revisit its headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_URN}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((uri or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frames of one archive: the dictionary, then each record."""
    import zstandard

    records = (format_record(*(c[i].as_py() for c in b.columns)) for b in batches for i in range(b.num_rows))
    sample: list[bytes] = []
    room = SAMPLE_BYTES
    while len(sample) < SAMPLE_RECORDS and room > 0 and (record := next(records, None)) is not None:
        sample.append(record)
        room -= len(record)
    if not sample:
        return
    compressor, out = zstandard.ZstdCompressor(), []
    try:
        shared = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, sample)) // 10), sample, k=200, d=8)
    except zstandard.ZstdError:  # too few or too small records to learn from
        shared = None
    if shared:
        data = shared.as_bytes()
        out.append(DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data)
        compressor = zstandard.ZstdCompressor(dict_data=shared)
    size = 0
    for group in (sample, records):
        for record in group:
            out.append(compressor.compress(record))
            size += len(out[-1])
            if size > SAMPLE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
                out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``mark_revisits`` pages to ``folder``, one archive for each partition of ``pages``."""
    rows = pages.select("id", "uri", "payload", "payload_digest", "refers_to").mapInArrow(_frames, "value binary")
    rows.select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(folder)


def frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame that begins at ``start`` ends."""
    import zstandard

    at = start + zstandard.frame_header_size(data[start : start + 18])
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("archive ends inside a frame")
        block = int.from_bytes(data[at : at + 3], "little")
        last, repeated = bool(block & 1), (block >> 1) & 3 == 1
        at += 3 + (1 if repeated else block >> 3)
    return at + 4 * zstandard.get_frame_parameters(data[start : start + 18]).has_checksum


def parse_record(record: bytes) -> tuple[str, str, str, str | None, str, int, bytes]:
    """The columns of one WARC record; an error names what is wrong with it."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not blank or not version.startswith("WARC/1."):
        raise ValueError(f"no WARC record: {record[:60]!r}")
    if missing := [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if f not in fields]:
        raise ValueError(f"record lacks {', '.join(missing)}")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} does not have the {length} bytes it announces")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    announced = next((int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"), len(payload))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if "warc-payload-digest" in fields else hashlib.sha1(payload).hexdigest()
    if fields["warc-type"] == "response" and (announced != len(payload) or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its length or digest")
    refers = fields.get("warc-refers-to")
    return fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri", ""), refers and refers.strip("<>"), digest, announced, payload


def read_frames(data: memoryview) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary in front of it."""
    import zstandard

    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic >> 4 == 0x184D2A5:  # skippable
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if at == 0 and data[:4] == DICTIONARY_MAGIC:
                content = bytes(data[8:end])
                if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
                    content = decoder.decompressobj().decompress(content)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        else:
            end = frame_end(data, at)
            yield decoder.decompressobj().decompress(data[at:end])
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with the columns ``RECORD_COLUMNS``.

    A damaged archive or record is an error.  A task holds one compressed archive at a time,
    so archives should stay well below an executor's memory.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in read_frames(memoryview(archive.as_buffer())):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > SAMPLE_BYTES:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_COLUMNS)


def page_id_of(record_id: str):
    """The page id in a record name column; null when it has none."""
    return F.expr(f"try_cast(substring({record_id}, {len(RECORD_URN) + 1}) AS bigint)")
