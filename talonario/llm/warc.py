"""WARC archives: written as one gzip stream, then normalised to one gzip member a record.

A whole-file stream can only be read from its start. The normaliser inflates it once, writes each
record as a member of its own, and a sidecar index says where each one begins, so that single
records can be fetched later. Files are written through pyarrow to a folder that every machine can
reach. A task writes under a fresh name and hands on only that name, so what a lost executor left
unfinished is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.tables import read, stored
from talonario.session import run_folder

REVISIT_BYTES = 1000  # equal payloads from this size on are stored once
ARCHIVE_BYTES = 64 << 20  # payload after which the next archive begins
_PIECE = 1 << 20
_GZIP = 31  # zlib's window setting for gzip framing
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# Schemes of paths as Spark takes them, and as pyarrow does.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def _uri(path: str) -> str:
    scheme, found, rest = path.partition("://")
    return f"{_SCHEMES.get(scheme, scheme)}://{rest}" if found else path


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(_uri(path))


def _record(page_id: str, url: str, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """One record; a revisit keeps the headers of the reply but not its payload."""
    code = base64.b32encode(bytes.fromhex(digest)).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head + payload if refers_to is None else head
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{code}",
              "WARC-Target-URI": "".join(url.split("\n")).replace("\r", "")}
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _records(stream) -> Iterator[bytes]:
    """Records of a gzip file, inflated piece by piece."""
    inflate, data = zlib.decompressobj(_GZIP), b""
    need = None  # length of the record at the start of ``data``, once its header is there
    while piece := stream.read(_PIECE):
        parts = [data]
        while piece:
            parts.append(inflate.decompress(piece))
            piece = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
        data, at = b"".join(parts), 0
        while True:
            if need is None:
                end = data.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                need = end - at + 8 + int(_fields(data[at:end])["Content-Length"])
            if len(data) - at < need:
                break
            yield data[at:at + need]
            at, need = at + need, None
        data = data[at:]
    if data:
        raise ValueError("an archive ends within a record")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as WARC files that are one gzip stream each; returns their ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; null texts count as empty. Of equal payloads of
    ``REVISIT_BYTES`` or more, the one with the largest ``page_id`` is stored and the others refer
    to it. Other columns are ignored. Rows without ``page_id`` are stored whole, under an empty name;
    rows that repeat an id are stored one by one. The records are dated now.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    digests = stored(rows.where(F.octet_length("payload") >= REVISIT_BYTES)
                     .select("page_id", "digest"), "payload-digests")
    first = stored(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"),
                                                 F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated-payloads")
    revisits = stored(digests.join(first, "digest").where("page_id < refers_to")
                      .select("page_id", "refers_to").distinct(), "revisits")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            for page, url, payload, digest, target in zip(
                    batch["name"], batch["url"], batch["payload"], batch["digest"],
                    batch["refers_to"]):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    files, local = _open(path)
                    out, size = files.open_output_stream(local, compression=None), 0
                    deflate = zlib.compressobj(wbits=_GZIP)
                out.write(deflate.compress(_record(page, url, payload, digest,
                                                   None if pd.isna(target) else int(target), date)))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path]})
        if out is not None:
            out.write(deflate.flush())
            out.close()
            yield pd.DataFrame({"path": [path]})

    _make_folder(pages.sparkSession, folder)
    named = rows.join(revisits, "page_id", "left") \
        .withColumn("name", F.coalesce(F.col("page_id").cast("string"), F.lit(""))).drop("page_id")
    return stored(named.mapInPandas(run, "path string"),
                  "whole-archives")


def _make_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _dealt(archives: DataFrame) -> DataFrame:
    """The paths dealt out to tasks. A stated number keeps Spark from merging these, as paths are short."""
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(n, "path")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives of any framing with one member a record; returns the new ``path``.

    Beside each file, ``<path>.idx`` lists the record id, offset and length of every member.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["path"]:
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                files, local = _open(path)
                (old, at_old), start = _open(source), 0
                with (old.open_input_stream(at_old, compression=None) as stream,
                      files.open_output_stream(local, compression=None) as out,
                      files.open_output_stream(local + ".idx") as index):
                    for record in _records(stream):
                        member = zlib.compress(record, wbits=_GZIP)
                        name = _fields(record[:record.index(b"\r\n\r\n")])["WARC-Record-ID"]
                        out.write(member)
                        index.write(f"{name} {start} {len(member)}\n".encode())
                        start += len(member)
                yield pd.DataFrame({"path": [path]})

    _make_folder(archives.sparkSession, folder)
    return stored(_dealt(archives).mapInPandas(run, "path string"),
                  "normalised-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of normalised archives, each fetched by its index entry.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) of the full
    payload, ``record_type``, ``refers_to`` and, for responses, ``payload``. A payload that does not
    match its digest raises ``ValueError``.
    """

    def page(name: str | None) -> int | None:
        return int(name[len("<urn:page:"):-1]) if name and name != "<urn:page:>" else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, local = _open(path)
                with files.open_input_stream(local + ".idx") as stream:
                    index = stream.read().decode().splitlines()
                rows = []
                with files.open_input_file(local) as stream:
                    for name, start, size in map(str.split, index):
                        stream.seek(int(start))
                        record = zlib.decompress(stream.read(int(size)), wbits=_GZIP)
                        head, reply = record[:-4].split(b"\r\n\r\n", 1)
                        fields, (http, payload) = _fields(head), reply.split(b"\r\n\r\n", 1)
                        kind = fields["WARC-Type"]
                        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{name} does not match its digest")
                        rows.append((page(name), int(_fields(http)["Content-Length"]), digest,
                                     kind, page(fields.get("WARC-Refers-To")),
                                     payload if kind == "response" else None))
                        if len(rows) == 256:
                            yield frame(rows)
                            rows = []
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest",
                                          "record_type", "refers_to", "payload"])
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return _dealt(archives).mapInPandas(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload binary")


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder``, normalise the archives and list the records read back."""
    target = run_folder(spark, "warc")
    whole = write_archives(read(spark, folder, "pages"), f"{target}/whole")
    return read_archives(normalise_archives(whole, f"{target}/members")).drop("payload")
