"""WARC archives of web pages and the capture index over them.

Archives are written with Spark's text writer, one record per line with the
record end as line separator, so they land on any storage Spark can write.
Each archive's records form a run sorted by URL key and time. The index is
an external merge: runs are cut at range boundaries, and each range merges
its runs with a loser tree, which gives capture histories in global order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.lookup import bounded_broadcast

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 2000
REPEATED_AT_ONCE = 1_000_000  # digests of repeated payloads that are broadcast; beyond that, pages are shuffled
CAPTURE_TIME = "1970-01-01T00:00:00Z"  # of pages without a capture time
INDEX = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record_offset long"
)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""

    @F.arrow_udf("string")
    def digest(payloads: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(hashlib.sha1(x.as_buffer() or b"").digest()).decode() for x in payloads], pa.string())

    return digest(payload)


def url_key(url: str | None) -> str:
    """Sortable key of a URL: host labels from the right, port, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    host = host.removeprefix("www.")
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}".lower()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0,
    time_col: str | None = None,
) -> None:
    """Write one WARC record per page below ``path``, which must not exist.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is a response and the others are revisit records that
    refer to it and hold no payload. Null html is an empty payload. Rows that
    repeat the smallest id are all responses; a page with a null id is a
    revisit only if an equal page has an id. Line ends in URLs are removed.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    captured = F.coalesce(F.col(time_col).cast("string"), F.lit(CAPTURE_TIME)) if time_col else F.lit(CAPTURE_TIME)
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", "").alias("url"),
        captured.alias("time"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        payload_digest(payload).alias("digest"),
    )
    repeated = (
        rows.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where((F.col("copies") > 1) & F.col("first").isNotNull())
        .drop("copies")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n")
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        "url",
        F.lit("\r\nWARC-Date: "),
        "time",
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"),
        F.lit("\r\n\r\n"),
        http,
    )
    record = F.concat(header.cast("binary"), body).cast("string")
    try:
        # next to a broadcast, whole payloads stay where they were read
        found = rows.join(bounded_broadcast(repeated, REPEATED_AT_ONCE), "digest", "left")
        (
            found.select(record.alias("value"))
            .write.option("lineSep", RECORD_END)
            .option("maxRecordsPerFile", RECORDS_PER_FILE)
            .text(path)
        )
    finally:
        repeated.unpersist()


def parse_archive(content: bytes, name: str = "") -> list[tuple]:
    """The records of an archive as INDEX rows, sorted by URL key, time and page."""
    view, at, rows = memoryview(content), 0, []
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(b": ", 1) for line in content[at : body - 4].split(b"\r\n")[1:])
        end = body + int(fields[b"Content-Length"])
        payload = content.index(b"\r\n\r\n", body) + 4
        http = dict(line.split(b": ", 1) for line in content[body : payload - 4].split(b"\r\n")[1:])
        kind = fields[b"WARC-Type"].decode()
        digest, size = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:"), int(http[b"Content-Length"])
        if kind == "response":  # what was stored counts, not what the header says
            size = end - payload
            digest = base64.b32encode(hashlib.sha1(view[payload:end]).digest()).decode()
        page, original = (
            int(x) if (x := fields.get(key, b"")[len("<urn:page:") : -1]) else None
            for key in (b"WARC-Record-ID", b"WARC-Refers-To")
        )
        url = fields[b"WARC-Target-URI"].decode()
        rows.append((url_key(url), fields[b"WARC-Date"].decode(), page, url, kind, original, size, digest, name, at))
        at = end + len(RECORD_END)
    return sorted(rows, key=_order)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is None, row[2] or 0, row[8], row[9]


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each row."""
    last = (True,)
    heads = [next(run, None) for run in runs]
    keys = [(False, _order(head)) if head else last for head in heads]
    count = len(runs)
    losers = [-1] * max(1, count)
    for leaf in range(count):  # play each leaf up to the first free inner node
        winner, node = leaf, (leaf + count) // 2
        while node and losers[node] != -1:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while count and keys[winner := losers[0]] != last:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = (False, _order(heads[winner])) if heads[winner] else last
        node = (winner + count) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives below ``path`` back: one INDEX row per record, in order of URL key, time and page.

    The order is global: it holds inside each partition and from one to the next.
    """
    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in INDEX.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                yield from _batches(iter(parse_archive(content.as_py(), name.as_py().rpartition("/")[2])), schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[8], []).append(row)
        for run in runs.values():
            run.sort(key=_order)  # the shuffle may deliver the blocks of a run in any order
        yield from _batches(merge_runs([iter(run) for run in runs.values()]), schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = files.mapInArrow(read, INDEX)
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, INDEX)
