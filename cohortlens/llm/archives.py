"""Web archives (WARC) as a Spark data source, and the records of crawled pages.

``df.write.format("warc").save(path)`` writes one gzip member per record, and
``spark.read.format("warc").load(path)`` reads them, a file per partition. A
member's gzip header tells its compressed length. A reader therefore decodes
only as far as the record's headers, checks them against the pushed filters,
and goes on to the next record without decoding a payload nobody asked for.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")
_FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = struct.Struct("<2sBBIBBH2sHII")  # a header with the two lengths in an extra field "sl"
_FIRST_READ = 1 << 12


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def encode_record(row: dict, date: str) -> bytes:
    """A gzip member with the row's record. A revisit keeps the HTTP headers only."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n").encode()
    body = http + (payload if row["record_type"] == "response" else b"")
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", date),
              ("WARC-Target-URI", re.sub(r"\s", "%20", row["target_uri"] or "")),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if row["refers_to"]:
        fields += [("WARC-Refers-To", f"<{row['refers_to']}>"), ("WARC-Profile", _REVISIT)]
    data = b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + body + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(data) + packer.flush()
    head = _GZIP.pack(b"\x1f\x8b", 8, 4, 0, 0, 255, 12, b"sl", 8, _GZIP.size + len(packed) + 8, len(data) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare_digest(digest: str | None) -> str | None:
    """A SHA-1 in lower-case hexadecimal, whether written so or in base 32;
    any other digest as it stands."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() == "sha1" and re.fullmatch("[0-9A-Fa-f]{40}", value):
        return value.lower()
    if kind.lower() == "sha1" and re.fullmatch("[A-Za-z2-7]{32}", value):
        return base64.b32decode(value.upper()).hex()
    return digest


def read_records(file: pa.NativeFile, wanted: dict[str, set], payloads: bool) -> Iterator[tuple]:
    """Records of one archive whose fields have a wanted value, in file order.

    The payload of an HTTP record is what follows its HTTP headers, that of any
    other record its whole block.
    """
    size, at = file.size(), 0
    while at < size:
        file.seek(at)
        data = file.read(_FIRST_READ)
        known = len(data) >= _GZIP.size and data[3] == 4 and data[12:14] == b"sl"
        length = _GZIP.unpack_from(data)[9] if known else None
        # Without lengths in its header, a member ends where decoding it ends.
        unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
        text = unpacker.decompress(data)
        read = len(data)

        def more(unpacker=unpacker) -> bytes:
            nonlocal read
            data = file.read(1 << 16)
            read += len(data)
            if not data and not unpacker.eof:
                raise EOFError("an archive ends within a record")
            return unpacker.decompress(data)

        while b"\r\n\r\n" not in text and not unpacker.eof:
            text += more()
        head, _, rest = text.partition(b"\r\n\r\n")
        fields = _headers(head)
        row = {name: fields.get(field.lower()) for name, field in _FIELDS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = _bare_digest(row["payload_digest"])
        keep = all(row[name] in values for name, values in wanted.items())
        parts = [rest]
        if keep:
            held, full = int(fields.get("content-length", 0)), None
            if fields.get("content-type", "").lower().startswith("application/http"):
                while b"\r\n\r\n" not in (rest := b"".join(parts)) and not unpacker.eof:
                    parts.append(more())
                http, _, payload = rest.partition(b"\r\n\r\n")
                held = max(0, held - len(http) - 4)
                parts = [payload]
                if row["record_type"] == "revisit":  # it lacks the payload that its headers describe
                    full = _headers(http).get("content-length")
        while not unpacker.eof and (length is None or keep and payloads):
            parts.append(more())
        if keep:
            payload = b"".join(parts)[:held] if payloads and row["record_type"] != "revisit" else None
            yield (*(row[name] for name in _FIELDS), int(full) if full and full.isdigit() else held, payload)
        at += length or read - len(unpacker.unused_data)


class ArchiveSource(DataSource):
    """Options: ``path``, and ``payloads`` ("false" leaves them null and undecoded)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


class ArchiveFile(InputPartition):
    """One file of an archive."""


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for own in filters:
            if isinstance(own, (EqualTo, In)) and len(own.attribute) == 1 and own.attribute[0] in _FIELDS:
                values = {own.value} if isinstance(own, EqualTo) else set(own.value)
                name = own.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield own

    def partitions(self) -> list[ArchiveFile]:
        system, path = _filesystem(self.path)
        files = system.get_file_info(pafs.FileSelector(path))
        return [ArchiveFile(x.path) for x in sorted(files, key=lambda x: x.path) if x.path.endswith(".warc.gz")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition is None:  # an archive without files
            return
        system, _ = _filesystem(self.path)
        with system.open_input_file(partition.value) as file:
            yield from read_records(file, self.wanted, self.payloads)


class Written(WriterCommitMessage):
    def __init__(self, name: str):
        self.name = name


class ArchiveWriter(DataSourceArrowWriter):
    """Each task writes a file of its own under a name that readers pass over;
    the driver renames the files of the tasks that count."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date
        system, folder = _filesystem(path)
        system.create_dir(folder, recursive=True)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _filesystem(self.path)
        name = f"{folder}/{uuid.uuid4().hex}.open"
        with system.open_output_stream(name) as file:
            for batch in batches:
                for row in range(batch.num_rows):
                    file.write(encode_record({k: v[0] for k, v in batch.slice(row, 1).to_pydict().items()}, self.date))
        return Written(name)

    def commit(self, messages: list[Written]) -> None:
        system, _ = _filesystem(self.path)
        for message in messages:
            if message is not None:
                system.move(message.name, message.name.removesuffix(".open") + ".warc.gz")


def page_records(pages: DataFrame, *, id_column: str = "page_id", url: str = "url", html: str = "html",
                 least_bytes: int = 1000) -> DataFrame:
    """One archive record per page. Of pages with the same payload of at least
    ``least_bytes`` bytes, that with the largest id is the response and the
    others revisit it; all others are responses. A null page has an empty payload.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("target_uri"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    held = (rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
            .agg(F.max("id").alias("held_by"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    revisit = F.coalesce(F.col("held_by") != F.col("id"), F.lit(False))
    return rows.join(held, "payload_digest", "left").select(
        name("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        "payload_digest", F.when(revisit, name("held_by")).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records of the source's schema as a new archive at ``path``."""
    records.sparkSession.dataSource.register(ArchiveSource)
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records at ``path``. Filters by value on its text columns are pushed to
    the reader, which the session is set to allow."""
    spark.dataSource.register(ArchiveSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads)).load(path)
