"""WARC archives with an index merged from sorted runs.

Every task writes one archive, a gzip member for each record, and a run: the index of its
own captures, sorted by URL key and time. The runs are then merged outside memory. The key
space is cut into ranges; a task merges one range of the runs with a loser tree and holds
one row group of each run at a time. No task opens more than ``FAN_IN`` runs: where there are
more, passes before the last merge them into fewer, each of a narrower range. The result is
one ordered history of all captures.

Pages with equal payloads are stored once: the one with the largest id is a ``response``,
the others are ``revisit`` records that point to it.

Defined results: a null html counts as empty; a null or broken url is its own key; captures
of one URL at one time are ordered by page id; repeated rows keep a record each; payloads
below ``least_bytes`` are never replaced; extra columns are ignored; an empty table gives
no records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.files import in_arrow, new_folder, open_store, written

#: The capture time of pages that carry none.
CAPTURED_AT = "2026-01-01T00:00:00Z"
#: Captures that one merging task orders, about, and the number of keys that choose the ranges, about.
RANGE_ROWS = 4_000
RANGE_KEYS = 10_000
GROUP_ROWS = 512
#: Runs that one task merges at most, and captures that it writes to a merged run, about.
FAN_IN = 64
MERGED_ROWS = 1_000_000

INDEX = pa.schema([("key", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


class LoserTree:
    """Merges sorted iterators. Inner places hold the loser of each match, so taking the
    smallest item replays only the matches on the way from its leaf to the top."""

    def __init__(self, streams: Iterable[Iterator]):
        self.streams = [iter(s) for s in streams]
        self.heads = [next(s, None) for s in self.streams]
        self.losers = [-1] * max(1, len(self.streams))
        for i in range(len(self.streams)):
            self._replay(i)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) < (y, b))

    def _replay(self, winner: int) -> None:
        place = (winner + len(self.streams)) // 2
        while place > 0:
            other = self.losers[place]
            if other < 0:
                # Still being built: wait here for the stream from the other side.
                self.losers[place] = winner
                return
            if self._before(other, winner):
                self.losers[place], winner = winner, other
            place //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.streams and (top := self.heads[self.losers[0]]) is not None:
            winner = self.losers[0]
            yield top
            self.heads[winner] = next(self.streams[winner], None)
            self._replay(winner)


def url_key(url: Column) -> Column:
    """The URL with its host reversed, so that a site's pages are neighbours."""
    part = lambda name: F.try_parse_url(url, F.lit(name))
    host = F.array_join(F.reverse(F.split(F.lower(part("HOST")), r"\.")), ",")
    key = F.concat(host, F.lit(")"), F.lower(F.coalesce(part("FILE"), F.lit("/"))))
    return F.replace(F.coalesce(key, url, F.lit("")), F.lit(" "), F.lit("%20"))


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP header, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """The fields of one record; a response's digest is checked against its payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), digest) != (size, _digest(payload)):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    page = lambda name: int(number) if (number := fields.get(name, "")[10:-1]) else None
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "url": fields["WARC-Target-URI"], "captured_at": fields["WARC-Date"],
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write archives and their runs; returns (archive, run, n) for each pair of files."""
    html = F.coalesce("html", F.lit(""))
    captured = F.col("captured_at") if "captured_at" in pages.columns else F.lit(CAPTURED_AT)
    known = pages.select("page_id", "url", html.alias("html"), captured.cast("string").alias("date"), F.sha1(html.cast("binary")).alias("digest"))
    # Only payloads that occur twice are joined back, so most pages meet no partner.
    sizes = pages.select(F.sha1(html.cast("binary")).alias("digest"), "page_id", F.octet_length(html).alias("size"))
    copies = sizes.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.coalesce(F.col("page_id"), F.lit(-(2**63))) < F.col("kept"), F.col("kept"))
    key = F.concat_ws(" ", url_key(F.col("url")), "date", F.lpad(F.coalesce(F.col("page_id") + F.lit(2**62), F.lit(0)).cast("string"), 20, "0"))
    rows = known.join(copies, "digest", "left").select("page_id", "url", "date", "html", refers.alias("refers_to"), key.alias("key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = run = None
        offset = count = 0
        for batch in batches:
            index = []
            if archive is None:
                store, base = open_store(folder)
                store.create_dir(base)
                name = uuid.uuid4().hex
                archive = store.open_output_stream(f"{base}/{name}.warc.gz", compression=None)
                run = pq.ParquetWriter(f"{base}/{name}.run", INDEX, filesystem=store)
            for page_id, url, date, text, refers_to, place in zip(*(column for column in batch.columns)):
                payload = text.as_py().encode()
                member = record(page_id.as_py(), url.as_py(), date.as_py(), payload, _digest(payload), refers_to.as_py())
                archive.write(member)
                index.append((place.as_py(), f"{folder}/{name}.warc.gz", offset, len(member)))
                offset += len(member)
            count += len(index)
            if index:
                run.write_table(pa.table([list(c) for c in zip(*index)], schema=INDEX), row_group_size=GROUP_ROWS)
        if archive is not None:
            archive.close()
            run.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}.warc.gz"], "run": [f"{folder}/{name}.run"], "n": [count]})

    return written(in_arrow(rows.sortWithinPartitions("key"), write, "archive string, run string, n long"), "archives")


@lru_cache(maxsize=64)
def _source(path: str):
    store, name = open_store(path)
    return store.open_input_file(name)


def _part_of_run(path: str, low: str, high: str | None) -> Iterator[tuple]:
    """A run's entries from ``low`` up to ``high``; only row groups that may hold them are read."""
    store, name = open_store(path)
    with pq.ParquetFile(store.open_input_file(name)) as run:
        for i in range(run.num_row_groups):
            known = run.metadata.row_group(i).column(0).statistics
            if known is not None and known.has_min_max and (known.max < low or (high is not None and known.min >= high)):
                continue
            for entry in zip(*run.read_row_group(i).to_pydict().values()):
                if entry[0] >= low and (high is None or entry[0] < high):
                    yield entry


def _merged_run(paths: list[str], low: str, high: str | None, folder: str) -> str | None:
    """Merge one range of some runs into a new run; null where they hold nothing in it."""
    entries = iter(LoserTree(_part_of_run(p, low, high) for p in paths))
    rows = list(islice(entries, GROUP_ROWS))
    if not rows:
        return None
    store, base = open_store(folder)
    store.create_dir(base)
    name = f"{uuid.uuid4().hex}.run"
    with pq.ParquetWriter(f"{base}/{name}", INDEX, filesystem=store) as run:
        while rows:
            run.write_table(pa.table([list(c) for c in zip(*rows)], schema=INDEX))
            rows = list(islice(entries, GROUP_ROWS))
    return f"{folder}/{name}"


def _few_runs(spark: SparkSession, runs: list[str], cuts: list[str]) -> list[tuple[int, int, list[str]]]:
    """Spans of ranges (first, end, runs) with at most ``FAN_IN`` runs each. Every pass merges
    runs in groups and cuts the spans finer, so its tasks stay equally small."""
    folder = new_folder(spark, "merged-runs")
    ready, waiting = [], [(0, len(cuts), sorted(runs))]
    while waiting:
        tasks = []
        for first, end, files in waiting:
            if len(files) <= FAN_IN:
                ready.append((first, end, files))
                continue
            step = max(1, MERGED_ROWS * len(files) // (RANGE_ROWS * FAN_IN))
            for a in range(first, end, step):
                z = min(a + step, end)
                high = cuts[z] if z < len(cuts) else None
                tasks += [(a, z, cuts[a], high, files[i : i + FAN_IN]) for i in range(0, len(files), FAN_IN)]
        waiting = []
        if tasks:

            def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for row in batch.to_pylist():
                        run = _merged_run(row["runs"], row["low"], row["high"], folder)
                        yield pa.RecordBatch.from_pydict({"first": pa.array([row["first"]], pa.int32()), "end": pa.array([row["end"]], pa.int32()), "run": pa.array([run], pa.string())})

            spread = spark.createDataFrame(tasks, "first int, end int, low string, high string, runs array<string>").repartition(len(tasks))
            merged = written(in_arrow(spread, merge, "first int, end int, run string"), "merged-runs").where("run IS NOT NULL")
            waiting = [tuple(r) for r in merged.groupBy("first", "end").agg(F.array_sort(F.collect_list("run"))).collect()]
    return ready


def capture_histories(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """All records in order of URL key and time, read back from the archives. Each partition
    holds one range of keys, and ``range_no`` orders them."""
    runs = [r.run for r in archives.select("run").collect()]
    if not runs:
        return spark.createDataFrame([], HISTORY)
    total = archives.agg(F.sum("n")).first()[0]
    # A sample of keys places the cuts between ranges; every record is merged all the same.
    sampled = F.pmod(F.xxhash64("key"), F.lit(max(1, total // RANGE_KEYS))) == 0
    chosen = sorted(r.key for r in spark.read.parquet(*runs).select("key").where(sampled).collect())
    n = max(1, min(len(chosen), -(-total // RANGE_ROWS)))
    cuts = ["", *dict.fromkeys(chosen[len(chosen) * i // n] for i in range(1, n))]
    ends = [*cuts[1:], None]
    ranges = [(i, cuts[i], ends[i], files) for first, end, files in _few_runs(spark, runs, cuts) for i in range(first, end)]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out = []
                for key, archive, offset, length in LoserTree(_part_of_run(r, row["low"], row["high"]) for r in row["runs"]):
                    source = _source(archive)
                    source.seek(offset)
                    out.append(parse_record(source.read(length)) | {"range_no": row["range_no"], "url_key": key.split(" ")[0]})
                    if len(out) == 1000:
                        yield pa.RecordBatch.from_pylist(out, HISTORY_ARROW)
                        out = []
                yield pa.RecordBatch.from_pylist(out, HISTORY_ARROW)

    spread = spark.createDataFrame(ranges, "range_no int, low string, high string, runs array<string>").repartition(max(1, len(ranges)))
    return in_arrow(spread, merge, HISTORY)


HISTORY = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, captured_at string, url_key string, range_no int"
HISTORY_ARROW = pa.schema([(f.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.split()[1]]) for f in HISTORY.split(", ")])


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder and return their ordered capture histories."""
    return capture_histories(spark, write_archives(pages, new_folder(spark, "web-archives")))
