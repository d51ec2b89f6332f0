"""Web captures as WARC archives, and one globally ordered index over them.

Every task writes archives with Spark's text writer (the record separator is
the writer's line separator), so any file system Spark can write to will do.
Payloads captured before are not stored again: a ``revisit`` record refers to
the ``response`` that holds them. Reading an archive back yields a run of index
entries sorted by URL key and time; the runs are dealt out by key ranges and
merged with a loser tree, which gives each URL's captures in order.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import fresh_dir

#: Payloads shorter than this are always stored.
SMALLEST_REVISIT = 100
RECORDS_PER_FILE = 2000
_END = "\r\n\r\n"
_ENTRY = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, archive string, offset long")


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", captured_column: str | None = None) -> None:
    """Write one record per row as gzip-compressed WARC files under ``path``.

    Of equal payloads of at least 100 bytes the row with the smallest id is
    stored. NULL payloads are empty, a NULL url leaves its header out, and
    without a capture time (a timestamp) 1970-01-01 is written. Ids are
    integers; rows with a NULL id cannot be referred to and are left out.
    """
    when = F.col(captured_column).cast("timestamp") if captured_column else F.lit(None).cast("timestamp")
    rows = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.regexp_replace(F.col(url_column).cast("string"), r"[\r\n]+", "%0A").alias("url"),
        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"),
        F.coalesce(F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z")).alias("date"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    repeated = rows.where(F.col("bytes") >= SMALLEST_REVISIT).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") < F.col("id"), F.lit(False)))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(_END))
    block = F.when(F.col("revisit"), F.lit("")).otherwise(F.concat(answer, "payload"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "id", F.lit(">")), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), "bytes"),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    rows.select(F.concat(head, F.lit(_END), block)).write.options(
        lineSep=_END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Records of one archive: place, headers (lower-case names) and block."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at : body - 4].decode("utf-8", "surrogatepass").split("\r\n")
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        end = body + int(headers["content-length"])
        yield at, headers, data[body:end]
        at = end + 4


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then the rest, so that a site's pages stand together."""
    host, slash, path = (url or "").partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def read_archives(spark, path: str) -> DataFrame:
    """One index entry per record under ``path``; a response's payload is checked against its digest."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in _ENTRY.split(", ")]
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                run = []
                for at, head, block in records(gzip.decompress(content)):
                    size, digest = int(head["x-payload-length"]), head["warc-payload-digest"].removeprefix("sha256:")
                    page, first = (int(head[k][len("<urn:page:") : -1]) if k in head else None for k in ("warc-record-id", "warc-refers-to"))
                    if head["warc-type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        size, found = len(payload), hashlib.sha256(payload).hexdigest()
                        if found != digest:
                            raise ValueError(f"damaged record of page {page} in {archive}")
                    run.append((url_key(head.get("warc-target-uri")), head["warc-date"], page, size, digest, head["warc-type"],
                                first, archive, at))
                yield pd.DataFrame(sorted(run, key=lambda e: e[:3]), columns=names).astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInPandas(index, _ENTRY)


class LoserTree:
    """Merge of sorted lists: each inner node keeps the loser of its match, so a next item costs one path of matches."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.at[a] >= len(self.runs[a]):
            return False
        return self.at[b] >= len(self.runs[b]) or (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node > 0:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                run, self.losers[node] = self.losers[node], run
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.at[self.losers[0]] < len(self.runs[self.losers[0]]):
            winner = self.losers[0]
            yield self.runs[winner][self.at[winner]]
            self.at[winner] += 1
            self._play(winner)


def merged_index(entries: DataFrame) -> DataFrame:
    """Index entries in global order of URL key, capture time and page id.

    Key ranges become partitions, in order. Within one, the ascending runs that
    arrive from the archives are merged; ``place`` numbers a range's entries.
    A URL captured very often is split over several ranges by time.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, columns = [], None
        for batch in batches:
            columns = list(batch)
            for entry in batch.astype(object).itertuples(index=False, name=None):
                if not runs or entry[:3] < runs[-1][-1][:3]:
                    runs.append([])
                runs[-1].append(entry)
        keyed = [[(e[:3], k) for k, e in enumerate(run)] for run in runs]
        tagged = [[(key, r, k) for key, k in run] for r, run in enumerate(keyed)]
        ordered = [runs[r][k] for _, r, k in LoserTree(tagged)]
        if ordered:
            result = pd.DataFrame(ordered, columns=columns).astype({"refers_to": "Int64"})
            yield result.assign(place=range(len(result)))

    return entries.repartitionByRange("url_key", "captured_at", "page_id").mapInPandas(merge, f"{_ENTRY}, place long")


def archive_round_trip(pages: DataFrame, captured_column: str | None = None, **columns: str) -> DataFrame:
    """Write ``pages`` as archives in a new folder under the shared one, and return the merged index read back from them."""
    path = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, path, captured_column=captured_column, **columns)
    return merged_index(read_archives(pages.sparkSession, path))
