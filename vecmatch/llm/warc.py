"""Web archives (WARC): written by Spark's own writer, read by a Python data source.

``write_archives`` turns pages into response records, and repeated payloads into revisit
records that refer to the first of them.  Records are composed by DataFrame functions and
written as text files, so the archives can lie in any store that Spark can write, and a lost
task is simply written again.

``read_archives`` plans one partition per group of files.  Conditions on the record type
and on header columns reach the reader, which parses a record's headers first and skips the
payloads of all records that they, or the caller, do not want.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringContains, StringStartsWith

from vecmatch.session import materialize, ship_package

VERSION = "WARC/1.1"
_CRLF = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_FROM, _BASE32_TO = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Bytes of archive files that one task reads, unless a single file is larger.
PARTITION_BYTES = 128 << 20
PAGES_PER_FILE = 20_000
_BATCH_BYTES = 8 << 20
#: Columns that are headers, by their names in the archive.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "payload_length": "x-payload-length",
}


def payload_digest(payload):
    """SHA-1 of a string or binary column in upper-case base32."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), _BASE32_FROM, _BASE32_TO)


def _page_urn(page_id):
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(name: str, value):
    """A header line, or nothing where the value is null; line breaks in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value, "\r\n", "  "), F.lit(_CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder ``path``.

    A null html is an empty payload.  Of the pages with equal payloads of at least
    ``least_revisit_bytes`` bytes the one with the smallest page_id is the response and the
    others revisit it; rows that repeat that page_id are responses too.  Other columns are
    ignored, and an empty table gives an archive without records.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", payload_digest("html"))
    repeated = materialize(
        rows.filter(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null").drop("n"),
        "repeated-payloads",
    )
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first")))
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), size, F.lit(_CRLF * 2))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit(VERSION + _CRLF),
        F.when(revisit, F.lit(f"WARC-Type: revisit{_CRLF}WARC-Profile: {_PROFILE}{_CRLF}")).otherwise(F.lit(f"WARC-Type: response{_CRLF}")),
        _header("WARC-Record-ID", _page_urn(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, _page_urn(F.col("first")))),
        _header("X-Payload-Length", size),
        F.lit(f"Content-Type: application/http; msgtype=response{_CRLF}Content-Length: "), F.octet_length(body).cast("string"),
        F.lit(_CRLF * 2), body, F.lit("\r\n\r"),  # the writer adds the last line feed
    )
    rows.select(record.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


@dataclass
class Files(InputPartition):
    names: list[str]


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path and the path in it; ``s3a`` and ``s3n`` are Hadoop's names for ``s3``.

    Keys and region of an object store come from the environment or the path's query string.
    """
    scheme, separator, rest = path.partition("://")
    return pafs.FileSystem.from_uri(f"s3://{rest}" if separator and scheme in ("s3a", "s3n") else path)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.wanted = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith, StringContains)) and f.attribute[0] in HEADERS and f.attribute != ("payload_length",):
                self.wanted.append(f)
            else:
                yield f

    def _passes(self, headers: dict[str, str]) -> bool:
        for f in self.wanted:
            value = headers.get(HEADERS[f.attribute[0]])
            if value is None or not (
                isinstance(f, IsNotNull)
                or isinstance(f, EqualTo) and value == f.value
                or isinstance(f, In) and value in f.value
                or isinstance(f, StringStartsWith) and value.startswith(f.value)
                or isinstance(f, StringContains) and f.value in value
            ):
                return False
        return True

    def partitions(self) -> list[Files]:
        store, root = _store(self.path)
        found = [x for x in store.get_file_info(pafs.FileSelector(root)) if x.is_file and x.size and x.base_name[0] not in "._"]
        groups, size = [[]], 0
        for x in sorted(found, key=lambda x: x.path):
            if groups[-1] and size + x.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(x.path)
            size += x.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        rows, held = [], 0
        for name in partition.names:
            with store.open_input_file(name) as raw:
                source = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for headers, payload in self._records(source, name):
                    rows.append((headers, payload))
                    held += len(payload or b"") + 1024
                    if held > _BATCH_BYTES:
                        yield self._batch(rows)
                        rows, held = [], 0
        yield self._batch(rows)

    def _records(self, source, name: str) -> Iterator[tuple[dict[str, str], bytes | None]]:
        while line := source.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{name}: no WARC record where one should start")
            headers = {}
            while (line := source.readline()).strip():
                key, _, value = line.decode("utf-8").partition(":")
                headers[key.strip().lower()] = value.strip()
            length = int(headers["content-length"])
            if not self._passes(headers):
                source.seek(length, io.SEEK_CUR)
                continue
            payload = None
            if self.payloads and headers.get("warc-type") != "revisit":
                body = source.read(length)
                if len(body) < length:
                    raise ValueError(f"{name}: the last record is cut off")
                http = headers.get("content-type", "").startswith("application/http")
                payload = body[body.index(b"\r\n\r\n") + 4 :] if http else body
            else:
                source.seek(length, io.SEEK_CUR)
            yield headers, payload

    @staticmethod
    def _batch(rows: list) -> pa.RecordBatch:
        columns = [pa.array([h.get(key) for h, _ in rows], pa.string()) for key in HEADERS.values()]
        return pa.RecordBatch.from_arrays([*columns, pa.array([p for _, p in rows], pa.binary())], [*HEADERS, "payload"])


class WarcSource(DataSource):
    """Data source ``warc``; options ``path`` and ``payloads`` (``false``: leave all payloads undecoded and null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") != "false")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the archives in a folder: header columns as strings and the payload, null for revisits.

    Turns on filter pushdown for Python data sources in the session.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("path", path).option("payloads", str(payloads).lower()).load()
