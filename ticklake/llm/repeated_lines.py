"""Lines that many documents share, removed from all of them but one.

Lines are compared by key: the line without white space at both ends, in lower case (A to
Z only). A key of ``MIN_CHARS`` characters or more that ``MIN_DOCS`` documents hold stays
only in the document with the largest id.

Only hashes travel. They are range-partitioned by hash and document, so that a line found
in a third of all documents is spread over many tasks, and sorted with the largest document
first. Each task streams through them: the first document of a hash keeps its lines, the
others lose theirs. A hash at the edge of a task may go on in the next one; its rows are
left open and decided afterwards with totals of the at most two such hashes of each task.
What comes out is a compressed bitmap for each document that loses lines, one bit a line,
in which 1 means that the line stays.

Defined results: a null or empty text is one empty line. Rows with equal id and text are
one document and get equal results; rows with equal ids and different texts are different
documents, ordered by a hash of their texts. Null ids come before all others. Extra columns
are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.files import in_arrow, written

MIN_CHARS = 20
MIN_DOCS = 3
SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What names a document: its id, and a hash of its text where ids repeat.
DOCUMENT = ["doc_id", "text_hash"]
HASH = ["high", "low"]
LINE_SCHEMA = "high long, low long, doc_id long, text_hash long, line int, n_lines int"
#: ``documents`` is null where the line is known to go. On the open rows of a task it adds
#: up to the number of documents that hold the hash there.
OPEN_SCHEMA = f"{LINE_SCHEMA}, documents long"
ROWS_A_BATCH = 10_000


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """A 128-bit hash of the key of every line that is long enough, with its place."""
    # Taken from the text before its lines become rows, not once for each of them.
    texts = docs.select("doc_id", F.xxhash64(_text()).alias("text_hash"), F.split(_text(), "\n", -1).alias("lines"))
    texts = texts.select(*DOCUMENT, F.size("lines").alias("n_lines"), "lines")
    placed = texts.select(*DOCUMENT, "n_lines", F.posexplode("lines").alias("line", "value"))
    placed = placed.withColumn("value", F.btrim("value", F.lit(SPACE))).where(F.length("value") >= min_chars)
    key = F.translate("value", UPPER, LOWER)
    # The constant in front changes the start value, so the two halves are independent.
    return placed.select(F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"), *DOCUMENT, "line", "n_lines")


def stream_repeats(rows: Iterable[tuple], min_docs: int) -> Iterator[tuple]:
    """The lines to drop and the open ones (``OPEN_SCHEMA``) of one task's sorted rows.

    At most the lines of ``min_docs - 1`` documents with one hash are held at a time.
    """
    held: list[tuple] = []
    found = 0
    for number, (_, same_hash) in enumerate(groupby(rows, itemgetter(0, 1))):
        if number > 1 and found >= min_docs:
            yield from ((*row, None) for place, row in held if place > 1)
        held, found = [], 0
        for found, (_, lines) in enumerate(groupby(same_hash, itemgetter(2, 3)), 1):
            if number == 0:  # The task before may hold larger documents with this hash.
                yield from ((*row, int(i == 0)) for i, row in enumerate(lines))
            elif found < min_docs:
                held += ((found, row) for row in lines)
            else:
                yield from ((*row, None) for row in lines)
    yield from ((*row, found if i == 0 else 0) for i, (_, row) in enumerate(held))


def dropped_lines(hashes: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The place of every line that goes."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        schema = pa.schema([(name, pa.int32() if kind == "int" else pa.int64()) for name, kind in map(str.split, OPEN_SCHEMA.split(", "))])
        for some in batched(stream_repeats(rows, min_docs), ROWS_A_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)

    order = [*HASH, F.desc_nulls_last("doc_id"), F.desc("text_hash")]
    ranges = hashes.repartitionByRange(*order).sortWithinPartitions(*order, "line")
    found = written(in_arrow(ranges, stream, OPEN_SCHEMA), "repeated-lines")
    known, undecided = found.where("documents IS NULL"), found.where("documents IS NOT NULL")
    largest = F.max(F.struct(*DOCUMENT))
    totals = undecided.groupBy(*HASH).agg(F.sum("documents").alias("total"), largest.alias("keeper")).where(F.col("total") >= min_docs)
    # Two hashes for each task at most.
    decided = undecided.join(F.broadcast(totals), HASH).where(~F.struct(*DOCUMENT).eqNullSafe(F.col("keeper")))
    places = [*DOCUMENT, "line", "n_lines"]
    return known.select(places).unionByName(decided.select(places))


def _pack(dropped: list[int], n_lines: int) -> bytes:
    keep = np.ones(n_lines, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def _unpack(keep: bytes, n_lines: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines).astype(bool)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``keep`` of the documents that lose lines."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, text_hash, lines, n_lines = batch.columns
            keep = pa.array(map(_pack, lines.to_pylist(), n_lines.to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([doc_id, text_hash, keep], [*DOCUMENT, "keep"])

    lines = dropped_lines(written(line_hashes(docs, min_chars), "line-hashes"), min_docs)
    # One document's lines, never more, come together.
    grouped = lines.groupBy(*DOCUMENT).agg(F.collect_list("line").alias("lines"), F.first("n_lines").alias("n_lines"))
    return in_arrow(grouped, pack, "doc_id long, text_hash long, keep binary")


def without_repeated_lines(docs: DataFrame, bitmaps: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the remaining ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, drops = [], [], []
            for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist()):
                size, dropped = text.count("\n") + 1, 0
                if keep is not None:
                    stays = _unpack(keep, size)
                    dropped = size - int(stays.sum())
                    text = "\n".join(line for line, stay in zip(text.split("\n"), stays) if stay)
                texts.append(text)
                sizes.append(size)
                drops.append(dropped)
            arrays = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(drops, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_lines", "n_dropped", "text"])

    bitmaps = keep_bitmaps(docs) if bitmaps is None else bitmaps
    bitmaps = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "keep")
    texts = docs.select("doc_id", _text().alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return in_arrow(texts.join(bitmaps, same, "left").select("doc_id", "text", "keep"), apply, "doc_id long, n_lines long, n_dropped long, text string")
