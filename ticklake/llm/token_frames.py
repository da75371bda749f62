"""Token ids in files of independent zstandard frames, one frame for each document.

A file is a run of zstandard frames, then two frames that plain decoders skip: the ids of
the documents, and a seek table in the published seekable format with each frame's
compressed size, size and checksum (low 32 bits of XXH64). A reader finds a document in
the table and decompresses its frame only; any zstandard tool can decompress the file whole.

Defined results: a null text counts as empty, and an empty text holds the end id only; a
null ``doc_id`` is kept and comes first; repeated ids are kept, in any order; extra columns
are ignored; an empty table gives no files.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.bpe import text_encoder
from ticklake.llm.files import in_arrow, new_folder, open_store

# Numbers of the published formats: skippable frames, and the seek table's footer.
DOC_IDS_MAGIC = 0x184D2A5D
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_FOOTER = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
NULL_ID = -(2**63)

FILES = "path string, first_id long, n_docs long, n_tokens long"


class FrameWriter:
    """Writes one file; ``ids`` of a document are little-endian unsigned 32-bit integers."""

    def __init__(self, sink, level: int = 1):
        self.sink = sink
        self.pack = zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.doc_ids: list[int] = []
        self.entries: list[bytes] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.pack.compress(ids)
        self.sink.write(frame)
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.entries.append(struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.n_tokens += len(ids) // 4

    def close(self) -> None:
        known = self.pack.compress(np.array(self.doc_ids, dtype="<i8").tobytes())
        self.sink.write(struct.pack("<II", DOC_IDS_MAGIC, len(known)) + known)
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), CHECKSUM_FLAG, SEEKABLE_FOOTER)
        self.sink.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table)) + table)
        self.sink.close()


class FrameReader:
    """Reads single documents of one file by position or by id."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        n, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE_FOOTER:
            raise ValueError("the file has no seek table")
        start = end - 9 - 12 * n
        self.entries = np.frombuffer(self._at(start, 12 * n), dtype="<u4").reshape(n, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        self.unpack = zstandard.ZstdDecompressor()
        ids_at = int(self.offsets[-1])
        known = self._at(ids_at + 8, start - 8 - ids_at - 8)
        self.doc_ids = np.frombuffer(self.unpack.decompress(known), dtype="<i8")

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def frame(self, position: int) -> bytes:
        """The ids of the document at ``position``, checked against its checksum."""
        size, _, checksum = self.entries[position].tolist()
        ids = self.unpack.decompress(self._at(int(self.offsets[position]), size))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {position} does not match its checksum")
        return ids

    def documents(self, doc_ids: list[int]) -> dict[int, np.ndarray]:
        """Token ids of the given documents; only their frames are read."""
        places = np.flatnonzero(np.isin(self.doc_ids, doc_ids))
        return {int(self.doc_ids[i]): np.frombuffer(self.frame(i), dtype="<u4") for i in places}


def write_token_frames(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Encode every text, append ``end_id`` and write files in ascending ``doc_id`` order.

    Returns the list of files, also stored as Parquet beside them. A task that runs again
    writes a new file; only files on the list count, so lost executors leave no copies.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder = None, text_encoder(tokenizer)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    store, base = open_store(folder)
                    store.create_dir(base)
                    name = f"{uuid.uuid4().hex}.tokens.zst"
                    writer = FrameWriter(store.open_output_stream(f"{base}/{name}", compression=None))
                writer.add(doc_id, encoder.encode(text.as_py() or "") + end)
        if writer is not None:
            writer.close()
            row = [f"{folder}/{name}"], [writer.doc_ids[0]], [len(writer.doc_ids)], [writer.n_tokens]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["path", "first_id", "n_docs", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listing = os.path.join(folder, "files")
    in_arrow(ordered, write, FILES).write.parquet(listing)
    return docs.sparkSession.read.schema(FILES).parquet(listing)


def read_token_frames(files: DataFrame) -> DataFrame:
    """Per document of the listed files: its id, the number of ids before it in the whole
    set (``start``), its number of ids and the CRC-32 of those ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as source:
                    reader = FrameReader(source)
                    frames = (reader.frame(i) for i in range(len(reader.doc_ids)))
                    sizes, sums = zip(*((len(ids) // 4, zlib.crc32(ids)) for ids in frames))
                starts = row["before"] + np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype("int64")
                doc_ids = pa.array(reader.doc_ids, mask=reader.doc_ids == NULL_ID)
                columns = [doc_ids, pa.array(starts), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file, so a single ordered window is small whatever the corpus holds.
    earlier = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    spread = placed.repartition(max(1, files.count()))
    return in_arrow(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_frames(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token frames to a new shared folder and describe what was read back."""
    return read_token_frames(write_token_frames(docs, new_folder(spark, "token-frames"), tokenizer, end_id))
