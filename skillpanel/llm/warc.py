"""Web archives (WARC 1.1) with zstandard: one compressed frame for each record.

An archive may start with a skippable frame that holds the dictionary for all
its records; as every record is a frame of its own, it can be read alone. Pages
whose payload an earlier page has already are written as revisits, without it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.corpus import table
from skillpanel.workspace import job_folder

# The skippable frame that holds a dictionary, by the format's own convention.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 65_536
# The dictionary is trained on this much of an archive's first payloads.
SAMPLE_BYTES = 4_000_000
# A task starts a new archive beyond this size.
ARCHIVE_BYTES = 1_000_000_000
# Shorter payloads are always written in full.
REVISIT_BYTES = 100
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record(record_id: str, kind: str, uri: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record's bytes. A revisit has the HTTP header with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no date
        "WARC-Target-URI": uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if kind == "revisit":
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_record(data: bytes) -> dict:
    """A record's fields; ``problem`` says what is wrong with it, or is None."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    if not blank or not version.startswith(b"WARC/1."):
        return {"problem": "no WARC header"}
    names = _headers(fields)
    length = names.get("content-length", "")
    out = {
        "record_id": names.get("warc-record-id", "").strip("<>") or None,
        "record_type": names.get("warc-type"),
        "target_uri": names.get("warc-target-uri"),
        "refers_to": names.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": names.get("warc-payload-digest", "").removeprefix("sha256:") or None,
    }
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "length differs from Content-Length"}
    if not (out["record_id"] and out["record_type"]):
        return out | {"problem": "a required header is missing"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    told = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(told) if told.isdecimal() else None}
    out |= {"payload_bytes": len(payload), "payload": payload}
    if told.isdecimal() and int(told) != len(payload):
        return out | {"problem": "payload length differs from its HTTP header"}
    if out["payload_digest"] not in (None, hashlib.sha256(payload).hexdigest()):
        return out | {"problem": "payload differs from its digest"}
    return out


def frames(file) -> Iterator[bytes]:
    """The records of an archive, one decoded frame at a time."""
    data = file.read(READ_BYTES)
    dictionary = None
    if data[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size and (more := file.read(READ_BYTES)):
            data += more
        held, data = data[8 : 8 + size], data[8 + size :]
        if held[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data or (data := file.read(READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(READ_BYTES)):
                raise zstandard.ZstdError("the archive ends within a frame")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives that column ``archive`` names, one row each.

    Paths must be within reach of every executor. A record whose headers or
    lengths are wrong has a ``problem``; where an archive can't be decoded any
    further, one row says so, and the other archives are still read.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["archive"]):
            store, name = _store(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as file:
                try:
                    for data in frames(file):
                        rows.append({"archive": path} | parse_record(data))
                        size += len(data)
                        if size > 16 * READ_BYTES:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, size = [], 0
                except zstandard.ZstdError as error:
                    rows.append({"archive": path, "problem": f"not readable from here on: {error}"})
            yield pd.DataFrame(rows, columns=names, dtype=object)

    # A number of its own keeps Spark from joining the short list into one task.
    return archives.select("archive").repartition(max(1, archives.count())).mapInPandas(read, RECORD_SCHEMA)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (record_id, url, html, digest, refers_to) as archives below ``folder``.

    Returns the archives (archive, records). Every attempt of a task writes files of its
    own, and only those of attempts that ended well are in the result.
    """

    def dictionary(payloads: pd.Series) -> bytes:
        sample = payloads[payloads.str.len().cumsum() <= SAMPLE_BYTES]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, list(sample)).as_bytes()
        except zstandard.ZstdError:  # too few pages to learn from
            return b""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, path, count = None, "", 0
        for batch in batches:
            payloads = batch["html"].map(str.encode)
            for row, payload in zip(batch.itertuples(index=False), payloads, strict=True):
                if file and file.tell() > ARCHIVE_BYTES:
                    file.close()
                    yield pd.DataFrame({"archive": [path], "records": [count]}, dtype=object)
                    file = None
                if not file:
                    path, count = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
                    store, name = _store(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    file, held = store.open_output_stream(name, compression=None), dictionary(payloads)
                    if held:
                        file.write(struct.pack("<II", DICTIONARY_MAGIC, len(held)) + held)
                    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(held)) if held else zstandard.ZstdCompressor()
                kind = "revisit" if row.refers_to else "response"
                file.write(packer.compress(record(row.record_id, kind, row.url, payload, row.digest, row.refers_to)))
                count += 1
        if file:
            file.close()
            yield pd.DataFrame({"archive": [path], "records": [count]}, dtype=object)

    # Written as a table, so that the archives are made once, however often the list is read.
    listing = f"{folder}/archives.parquet"
    pages.mapInPandas(write, "archive string, records long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages (page_id, url, html); pages with equal html refer to the first of them.

    Null html counts as empty and a null url as an empty one. The first is the
    page with the smallest id; payloads under ``REVISIT_BYTES`` are always kept.
    """
    html = F.coalesce("html", F.lit(""))
    told = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    long = told.where(F.octet_length("html") >= REVISIT_BYTES)
    # Only payloads that occur more than once: few rows beside the pages themselves.
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.when(F.col("first") != F.col("page_id"), F.concat(F.lit("urn:page:"), F.col("first")))
    own = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    return write_archives(told.join(first, "digest", "left").select(own.alias("record_id"), "url", "html", "digest", again.alias("refers_to")), folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and problem
    (null for a sound record). Pages that repeat an id have a row each.
    """
    folder = job_folder(spark, "archives", uuid.uuid4().hex)
    archives = archive_pages(table(spark, data_dir, "pages"), folder)
    read = read_archives(archives)

    def page(record_id: str):
        return F.expr(f"try_cast(substring({record_id}, 10) AS bigint)")

    return read.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
