"""Write pages to WARC files, read them back, and order their captures.

Archives are written by Spark's text writer: records end in a blank line, which serves as line
separator, so any file system that Spark writes to will do and a failed task leaves nothing behind.
Files are compressed whole, hence never split, and a reader takes the records in order by their
lengths, whatever a payload contains. Each reading task sorts what it reads into runs; a range of the index
is then merged from the runs by a loser tree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.session import materialize, scratch_path

#: Shorter payloads are always stored in full.
LEAST_SHARED_BYTES = 100
_BREAK = "\r\n"
_SEPARATOR = _BREAK * 2
#: Records of one sorted run, and captures that one merging task is meant to order.
RUN_RECORDS, RANGE_RECORDS = 20_000, 100_000


def _header(*lines: tuple[str, Column]) -> Column:
    """Header lines with the given values; a null value leaves its line out."""
    return F.concat_ws(_BREAK, *[F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in lines])


def write_archive(pages: DataFrame, path: str, captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of pages (page_id, url, html) to gzip-compressed WARC files in `path`.

    The payload is html in UTF-8, empty for null. Of equal payloads of 100 bytes and more, the one
    with the smallest page_id is stored; the others become revisits that refer to it. A column
    captured_at, as text, gives the capture time; without it all rows get the same.
    """
    payload = F.coalesce("html", F.lit(""))
    told = pages.select(
        F.col("page_id"),
        F.regexp_replace("url", r"[\s\x00-\x1f]+", "%20").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
        (F.coalesce(F.col("captured_at").cast("string"), F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)).alias("date"),
    )
    shared = told.where(F.col("bytes") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    revisits = shared.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    records = told.join(revisits, "page_id", "left")

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}"), _header(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))), F.lit(_SEPARATOR))
    block = F.concat(http, F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    name = lambda column: F.format_string("<urn:page:%s>", column.cast("string"))
    is_revisit = F.col("refers_to").isNotNull()
    head = _header(
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>"))),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(is_revisit, name(F.col("refers_to")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    records.select(F.concat(F.lit(f"WARC/1.1{_BREAK}"), head, F.lit(_SEPARATOR), block)).write.text(path, compression="gzip", lineSep=_SEPARATOR)


def records_of(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from file content that was cut at blank lines."""
    gap = _SEPARATOR.encode()
    held, size = [], 0
    headers: dict[str, str] | None = None
    for piece in pieces:
        held += [piece, gap]
        size += len(piece) + len(gap)
        while True:
            if headers is None:
                data = b"".join(held).lstrip(b"\r\n")
                head, found, rest = data.partition(gap)
                if not found:
                    held, size = [data], len(data)
                    break
                headers = dict(x.split(": ", 1) for x in head.decode("utf-8").split(_BREAK)[1:])
                held, size = [rest], len(rest)
            length = int(headers["Content-Length"])
            if size < length:
                break
            data = b"".join(held)
            yield headers, data[:length]
            held, size, headers = [data[length:]], size - length, None


def url_key(url: str | None) -> str:
    """The host's labels from last to first, then the path and query, so that a site's pages are neighbours."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    number, rows = TaskContext.get().partitionId() << 32, []
    columns = ["run", "url_key", "captured_at", "page", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def run() -> pd.DataFrame:
        return pd.DataFrame([(number, *x) for x in sorted(rows, key=lambda x: x[:3])], columns=columns)

    for headers, block in records_of(piece for batch in batches for piece in batch["value"]):
        http, _, payload = block.partition(_SEPARATOR.encode())
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        size = int(http.rpartition(b"Content-Length: ")[2])
        stored = headers["WARC-Type"] == "response"
        if stored and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        page, other = (headers.get(x, "")[10:-1] for x in ("WARC-Record-ID", "WARC-Refers-To"))
        rows.append((url_key(headers.get("WARC-Target-URI")), headers["WARC-Date"], page, size, digest, headers["WARC-Type"], other or None))
        if len(rows) == RUN_RECORDS:
            yield run()
            number, rows = number + 1, []
    if rows:
        yield run()


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """One sorted sequence from sorted runs, by a tree of losers.

    Each inner node keeps the run that lost there; the winner's next row only meets the losers on its
    way to the root.
    """
    count = len(runs)
    heads = [iter(r) for r in runs]
    now = [next(h, None) for h in heads]

    def before(a: int, b: int) -> bool:
        return now[b] is None or now[a] is not None and (now[a], a) < (now[b], b)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and now[best] is not None:
        yield now[best]
        now[best] = next(heads[best], None)
        node = (best + count) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs, columns = defaultdict(list), []
    for batch in batches:
        columns = list(batch.columns)
        for row in batch.itertuples(index=False, name=None):
            runs[row[0]].append((row[1:4], row))
    rows = [row for _, row in merged([sorted(r, key=lambda x: x[0]) for _, r in sorted(runs.items())])]
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives of `path`, ordered by URL key and time across the whole result.

    Returns url_key, captured_at, page (its id as text), payload_bytes, payload_digest, record_type
    and refers_to. A payload that doesn't match its digest is an error.
    """
    schema = "run long, url_key string, captured_at string, page string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    pieces = spark.read.text(path, lineSep=_SEPARATOR).select(F.col("value").cast("binary").alias("value"))
    runs = materialize(pieces.mapInPandas(_indexed, schema))
    ranges = max(1, -(-runs.count() // RANGE_RECORDS), spark.sparkContext.defaultParallelism)
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page").mapInPandas(_ordered, schema).drop("run")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in a new folder of the shared work folder and list what the archives hold."""
    spark, kind = pages.sparkSession, pages.schema["page_id"].dataType
    path = scratch_path(spark, "archives")
    write_archive(pages, path)
    page, other = F.nullif("page", F.lit("")).cast(kind), F.col("refers_to").cast(kind)
    return read_captures(spark, path).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", other.alias("refers_to"), "url_key", "captured_at"
    )
