"""Web pages as WARC records inside ZIP packages, and reading them back by range.

Each package holds a WARC file (``archive/``) of separately compressed records
and an index of their places (``indexes/``), both stored as they are.  Readers
find the index through the package's directory (:mod:`tillroll.llm.zip_reader`)
and then read only the records they want; nothing is unpacked.

Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
greatest key holds the payload as a ``response`` record, and the others are
``revisit`` records that refer to it.  Payloads are compared by SHA-1 and size.

Null payloads are empty ones.  A page without a URL has no target URI.  Rows
that repeat a key with the same payload are kept as records of the same type.  A row
without a key has an empty record id and becomes a response only if no page of the same payload has a
key.  An empty table gives a folder that reads as an empty table.  Other columns are not written.

Packages are written by the tasks under names of their own, and a table beside
them lists those of finished tasks, so what a lost or repeated task left behind
is never read.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import join_groups, shuffle_partitions, small_batches, stored
from tillroll.llm.zip_reader import members, read_range

#: A package is closed once it holds this much.
PACKAGE_BYTES = 1 << 29
#: Neighbouring records are read together up to this size.
READ_BYTES = 4 << 20

PACKAGES = "file string, bytes long, records long"
INDEX = "file string, start long, size long, record_id string, record_type string, url string, digest string"
RECORDS = "record_id string, record_type string, refers_to string, url string, digest string, payload_bytes long, payload binary"

WARC_FILE, INDEX_FILE = "archive/pages.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VISIBLE = "".join(map(chr, range(33, 127)))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(key: str | None) -> str:
    return f"<urn:page:{quote(key or '')}>"


def _record(page: pd.Series, digest: str, url: str | None, date: str) -> tuple[str, bytes]:
    """Type and bytes of the record of a page."""
    revisit = page.refers_to is not None
    kind = "revisit" if revisit else "response"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n".encode()
    if not revisit:
        block += page.payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": _id(page.key),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _id(page.refers_to) if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return kind, gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def sort_key(url: str) -> str:
    """The URL with its host from the top domain down, by which an index is sorted."""
    host, _, path = url.partition("://")[2].partition("/")
    return f"{','.join(reversed(host.lower().split('.')))})/{path.lower()}"


def _with_originals(pages: DataFrame, key: str, url: str, payload: str, least_bytes: int) -> DataFrame:
    """Pages with the key of the page that holds the same payload in ``refers_to``, if it is another one."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"))
    digest = F.concat_ws("-", F.sha1("payload"), F.octet_length("payload")).alias("digest")
    same = rows.where(F.octet_length("payload") >= least_bytes).groupBy(digest)
    same = same.agg(F.count("*").alias("copies"), F.max("key").alias("original")).where("copies > 1")
    found = join_groups(rows.withColumn("digest", digest), stored(same, "same-payloads"), "digest", "copies", ["key", "url"], "left")
    other = F.when(~F.col("key").eqNullSafe(F.col("original")), F.col("original"))
    return found.select(F.col("key").cast("string"), "url", "payload", other.cast("string").alias("refers_to"))


def write_packages(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    *,
    least_bytes: int = 0,
    date: datetime.datetime | None = None,
) -> None:
    """Write all ``pages`` to packages in the new folder ``path``, which all executors must reach."""
    small_batches(pages.sparkSession)
    at = (date or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    stamp = "".join(c for c in at if c.isdigit())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (page for batch in batches for page in batch.itertuples(index=False))
        store, folder = FileSystem.from_uri(f"{path}/packages")
        store.create_dir(folder, recursive=True)
        page = next(rows, None)
        while page is not None:
            name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zip"
            lines, place = [], 0
            with store.open_output_stream(f"{folder}/{name}") as file, zipfile.ZipFile(file, "w") as package:
                with package.open(WARC_FILE, "w", force_zip64=True) as warc:
                    while page is not None and place < PACKAGE_BYTES:
                        target = None if page.url is None else quote(page.url, safe=VISIBLE)
                        digest = base32_sha1(page.payload)
                        kind, record = _record(page, digest, target, at)
                        warc.write(record)
                        entry = {"url": target, "digest": f"sha1:{digest}", "offset": place, "length": len(record)}
                        entry |= {"filename": WARC_FILE, "id": _id(page.key), "type": kind}
                        lines.append(f"{sort_key(target or '')} {stamp} {json.dumps(entry)}\n")
                        place += len(record)
                        page = next(rows, None)
                package.writestr(INDEX_FILE, "".join(sorted(lines)))
                size = file.tell()
            yield pd.DataFrame({"file": [f"{path}/packages/{name}"], "bytes": [size], "records": [len(lines)]})

    found = _with_originals(pages, key, url, payload, least_bytes)
    found.mapInPandas(write, PACKAGES).write.parquet(f"{path}/finished")


def _open(file: str):
    store, name = FileSystem.from_uri(file)
    return store.open_input_file(name)


def read_index(packages: DataFrame) -> DataFrame:
    """One row for each record of some packages (column ``file``): where it is, its id, type, URL and digest.

    Filter it to read only some records with :func:`read_records`.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (name for batch in batches for name in batch["file"]):
            with _open(name) as file:
                held = members(file, file.size(), ("archive/", "indexes/"))
                starts = {m.name: m.start for m in held}
                for index in (m for m in held if m.name.startswith("indexes/")):
                    lines = read_range(file, index.start, index.size).decode().splitlines()
                    entries = [json.loads(line.split(" ", 2)[2]) for line in lines]
                    yield pd.DataFrame(
                        {
                            "file": name,
                            "start": [starts[e["filename"]] + e["offset"] for e in entries],
                            "size": [e["length"] for e in entries],
                            "record_id": [e["id"] for e in entries],
                            "record_type": [e["type"] for e in entries],
                            "url": [e["url"] for e in entries],
                            "digest": [e["digest"] for e in entries],
                        }
                    )

    spread = packages.select("file").repartition(shuffle_partitions(packages.sparkSession), "file")
    return spread.mapInPandas(read, INDEX)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from a compressed record; a payload that does not fit its digest is an error."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest, size = warc["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"])
    response = warc["warc-type"] == "response"
    if response and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"record {warc['warc-record-id']} is damaged")
    url, refers_to = warc.get("warc-target-uri"), warc.get("warc-refers-to")
    return warc["warc-record-id"], warc["warc-type"], refers_to, url, digest, size, payload if response else None


def _ranges(rows: pd.DataFrame) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Records that lie next to each other, up to ``READ_BYTES`` together."""
    name, run = None, []
    for row in rows.itertuples(index=False):
        joins = run and row.file == name and row.start == sum(run[-1]) and sum(run[-1]) - run[0][0] < READ_BYTES
        if run and not joins:
            yield name, run
            run = []
        name = row.file
        run.append((row.start, row.size))
    if run:
        yield name, run


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of :func:`read_index` point to.

    ``payload_bytes`` and ``digest`` of a revisit are those of the payload it refers to; its own is null.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, run in _ranges(batch):
                with _open(name) as file:
                    data = read_range(file, run[0][0], sum(run[-1]) - run[0][0])
                records = [parse_record(data[a - run[0][0] :][:size]) for a, size in run]
                yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORDS.split(", ")])

    part = F.expr(f"start div {READ_BYTES}")
    near = index.select("file", "start", "size").repartition(shuffle_partitions(index.sparkSession), "file", part)
    return near.sortWithinPartitions("file", "start").mapInPandas(read, RECORDS)


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """All records that :func:`write_packages` put into the folder ``path``, with the keys of their pages.

    Keys are text; ``page`` and ``refers_to`` are null where there is none.
    """
    finished = spark.read.schema(PACKAGES).parquet(f"{path}/finished")
    records = read_records(read_index(finished))

    def key(column: str) -> F.Column:
        inner = F.regexp_extract(column, "^<urn:page:(.*)>$", 1)
        return F.url_decode(F.nullif(inner, F.lit("")))

    return records.select(key("record_id").alias("page"), *records.columns[1:]).withColumn("refers_to", key("refers_to"))
