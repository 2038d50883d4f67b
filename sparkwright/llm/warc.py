"""WARC archives of web pages, with a merged index of all captures.

Every page becomes one record. Of records with equal payloads one keeps the payload and the others become
revisits that refer to it. Archives are plain WARC files written by Spark to any file system it reaches.

Reading them back gives, for each archive file, a run of captures sorted by URL key and time. The index
merges the runs: ranges of the key space go to tasks, each of which merges its slices of all runs with a
loser tree, so that the partitions in order hold every URL's captures as one history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import saved, ship, table
from sparkwright.session import run_path

ship(__name__)

BETWEEN = "\r\n\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 5_000
NO_TIME = "0001-01-01T00:00:00Z"
CAPTURE = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
           "url_key string, captured_at string, archive string, position bigint")


def base32(hex_digits: Column) -> Column:
    """Base32 text of a SHA-1 given as 40 hex digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, lower case."""
    rest = url.split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    name, _, port = host.partition(":")
    return (",".join(reversed(name.split("."))) + (f":{port}" if port else "") + ")" + slash + path).lower()


def write_archives(pages: DataFrame, min_payload: int = 0) -> str:
    """Write pages (page_id, url, html, captured_at) as WARC files; returns their folder.

    Among payloads of at least ``min_payload`` bytes that are equal, the record of the largest page_id is
    the response and the others revisit it. A null html is an empty payload, a null url an empty one, and a null
    time the earliest, ``NO_TIME``. Pages without an id are responses without a number. Repeated rows are archived
    as often as they occur.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
                        F.coalesce("captured_at", F.lit(NO_TIME)).alias("captured_at"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    shared = (rows.where(F.octet_length("payload") >= min_payload).groupBy("sha1")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(saved(shared.select("sha1", "first"), "shared-payloads"), "sha1", "left")
    again = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(BETWEEN))
    block = F.concat("http", F.when(F.col("again"), "").otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Date: "), "captured_at",
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("sha1")),
        F.when(F.col("again"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit(BETWEEN))
    records = rows.withColumn("again", again).withColumn("http", http).withColumn("block", block).select(F.concat(head, "block"))
    path = run_path(pages.sparkSession, "archives")
    # The two line ends after each record are the writer's line separator.
    records.write.option("lineSep", BETWEEN).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    return path


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, block) of every record, by the lengths that the headers state."""
    at, gap = 0, BETWEEN.encode()
    while at < len(archive):
        end = archive.index(gap, at)
        lines = archive[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = end + len(gap)
        stop = start + int(fields["Content-Length"])
        yield at, fields, archive[start:stop]
        at = stop + len(gap)


def page_number(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, each file's sorted by URL key, time and page.

    Length and digest of a response are taken from the payload read, and checked against its header.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = []
                for at, fields, block in records(gzip.decompress(content)):
                    http, _, payload = block.partition(BETWEEN.encode())
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rsplit(b": ", 1)[1])
                    if fields["WARC-Type"] == "response" and (
                            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                        raise ValueError(f"damaged record at {at} in {name}")
                    found.append((page_number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                  page_number(fields.get("WARC-Refers-To")), url_key(fields["WARC-Target-URI"]),
                                  fields["WARC-Date"], name, at))
                yield capture_batch(sorted(found, key=history_order))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, CAPTURE)


def capture_batch(captures: list[tuple]) -> pa.RecordBatch:
    """Captures as a batch of the columns in ``CAPTURE``; whole numbers stay exact beside nulls."""
    names, kinds = zip(*(column.split() for column in CAPTURE.split(", ")), strict=True)
    columns = zip(*captures, strict=True) if captures else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.int64() if kind == "bigint" else pa.string()) for values, kind in zip(columns, kinds, strict=True)], list(names))


def history_order(capture: tuple) -> tuple:
    """URL key, time and page; pages without an id come first."""
    return capture[5], capture[6], capture[0] is not None, capture[0] or 0


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so the next
    smallest capture costs one match per level on the path of the run that it came from."""
    queues = [iter(run) for run in runs if run]
    k = len(queues)
    heads = [next(q) for q in queues]

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        return (history_order(heads[a]), a) < (history_order(heads[b]), b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(queues[best], None)
        node = (best + k) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page over the partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[7], []).append(row)
        merged = merge_runs(sorted(slice_, key=history_order) for slice_ in runs.values())  # slices arrive sorted or nearly so
        while rows := list(islice(merged, 10_000)):
            yield capture_batch(rows)

    return captures.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(run, CAPTURE)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read the archives back and index their captures.

    The table has no capture times, so all pages carry the time of one crawl.
    """
    pages = table(spark, data_dir, "pages").withColumn("captured_at", F.lit("2026-01-01T00:00:00Z"))
    return capture_index(saved(read_archives(spark, write_archives(pages)), "captures"))
