"""Exact Jaccard join of texts on five-word shingles, as groups of linked documents.

1. Texts with equal sets become one node, so copies are never compared.
2. Of two similar sets, the parts with the smallest hashes share many shingles as well. Only
   those parts are counted across the corpus. Each node then keeps its rarest shingles, few
   enough to be cheap and enough to share one with every similar set; a passage that many
   documents quote is not among them.
3. Nodes that share such a shingle, directly or through others, form a block. Signature
   trees find the links in each block; a large block is dealt out in pairs of parts.
4. Links become components, and each document takes the smallest id in its own.

No link is lost: steps 2 and 3 only rule out pairs that cannot reach the threshold.

Defined results: texts without words (null, empty, white space) have no shingles and are
linked with nothing; repeated rows keep a row each; rows with null ids take part but never
name a component; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import components
from ticklake.llm.files import in_arrow, written
from ticklake.llm.shingles import BITS, mix, shingle_sets
from ticklake.llm.signature_tree import linked

PERCENT = 80
#: Shingles and texts in one packed row, about.
PACK = 200_000
#: Sets that one task compares with each other, and their shingles, about; larger blocks are split.
PART = 2_000
PART_SHINGLES = 4_000_000
#: Packed rows whose shingles one task counts, about.
PACKS_COUNTED = 50
KEY_BYTES = 5
MEMBER_BITS = 2**26


def _least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that a set of ``n`` shares with any similar set."""
    return -(-percent * n // 100)


def _spare(n: np.ndarray) -> np.ndarray:
    """Shared shingles asked for among the smallest ones, beyond those that may differ."""
    return np.maximum(1, n // 5)


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // KEY_BYTES, 8), dtype=np.uint8)
    out[:, :KEY_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, KEY_BYTES)
    return out.view("<u8").ravel()


def _padded(docs: DataFrame, *names: str) -> DataFrame:
    return docs.select(*names, F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))


def _nodes(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def packed_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Rows for many documents each: their ids, nodes and set sizes, and the shingles with
    the smallest hashes of every node."""

    def packed(held: list[tuple]) -> pa.RecordBatch:
        ids, sizes, nodes, part, small = map(np.concatenate, zip(*held))
        row = [uuid.uuid4().int >> 65], [ids], [nodes], [sizes], [part], [_packed(small)]
        kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], ["pack", "ids", "nodes", "sizes", "parts", "shingles"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for first, sizes, shingles in shingle_sets(batch.column(1)):
                nodes, ends = _nodes(sizes, shingles), np.cumsum(sizes)
                part = np.where(sizes > 0, sizes - _least_overlap(sizes, percent) + _spare(sizes), 0)
                rank = np.arange(len(shingles)) - np.repeat(ends - sizes, sizes)
                small = shingles[rank < np.repeat(part, sizes)] >> np.uint64(BITS - 8 * KEY_BYTES)
                held.append((np.array(batch.column(0).slice(first, len(sizes)).to_pylist(), dtype=object), sizes, nodes, part, small))
                count += len(small) + len(sizes)
                if count >= PACK:
                    yield packed(held)
                    held, count = [], 0
        if held:
            yield packed(held)

    schema = "pack long, ids array<long>, nodes array<long>, sizes array<long>, parts array<long>, shingles binary"
    return in_arrow(_padded(docs, "doc_id"), pack, schema)


def _buckets(packs: DataFrame) -> int:
    """How many buckets the shingles are counted in; each has a bounded number of them."""
    return max(int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions")), packs.count() // PACKS_COUNTED)


def _frequencies(packs: DataFrame, buckets: int) -> DataFrame:
    """For each pack, how common its distinct shingles are in the corpus: (pack, levels),
    where each level holds a bucket of shingles and the bit lengths of their counts less 1.

    A shingle is sent once for each pack, however many of the pack's texts hold it.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, counts = np.unique(_unpacked(data.as_py()), return_counts=True)
                bucket = keys % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
                keys, counts = keys[order], np.minimum(counts[order], 255).astype(np.uint8)
                cuts = [(b, slice(a, z)) for b, (a, z) in enumerate(zip([0, *ends[:-1]], ends)) if z > a]
                columns = [[pack] * len(cuts), [b for b, _ in cuts], [_packed(keys[c]) for _, c in cuts], [counts[c].tobytes() for _, c in cuts]]
                kinds = pa.int64(), pa.int32(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["pack", "bucket", "shingles", "counts"])

    def count(table: pa.Table) -> pa.Table:
        found = [_unpacked(x.as_py()) for x in table["shingles"]]
        times = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in table["counts"]])
        _, place = np.unique(np.concatenate(found), return_inverse=True)
        total = np.bincount(place, weights=times)
        level = np.ceil(np.log2(total)).astype(np.uint8)[place]
        parts = np.split(level, np.cumsum([len(x) for x in found])[:-1])
        return pa.table({"pack": table["pack"], "bucket": table["bucket"], "levels": pa.array([p.tobytes() for p in parts], pa.binary())})

    dealt = in_arrow(packs.select("pack", "shingles"), deal, "pack long, bucket int, shingles binary, counts binary")
    levels = dealt.groupBy("bucket").applyInArrow(count, "pack long, bucket int, levels binary")
    return levels.groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("bucket", "levels"))).alias("levels"))


def _rarest_shingles(packs: DataFrame, percent: int) -> DataFrame:
    """(node, shingle): for nodes that may have a partner, shingles of which they share at
    least one with each."""
    buckets = _buckets(packs)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, sizes, parts, data, levels = (batch.column(i)[row].as_py() for i in range(5))
                nodes, sizes, parts, all_keys = np.array(nodes), np.array(sizes), np.array(parts), _unpacked(data)
                keys, place = np.unique(all_keys, return_inverse=True)
                level = np.empty(len(keys), dtype=np.uint8)
                level[np.argsort(keys % np.uint64(buckets), kind="stable")] = np.frombuffer(b"".join(x["levels"] for x in levels), np.uint8)
                level = level[place]
                owner = np.repeat(np.arange(len(nodes)), parts)
                needed = _spare(_least_overlap(sizes, percent))
                shared = np.bincount(owner[level > 0], minlength=len(nodes))
                once = np.zeros(len(nodes), dtype=bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                kept = (once & (sizes > 0) & (shared >= needed))[owner]
                owner, level, found = owner[kept], level[kept], all_keys[kept]
                order = np.lexsort((found, level, owner))
                owner, level, found = owner[order], level[order], found[order]
                rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
                chosen = (rank <= (parts - needed)[owner]) & (level > 0)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[owner[chosen]]), pa.array(found[chosen].astype(np.int64))], ["node", "shingle"])

    joined = packs.join(_frequencies(packs, buckets), "pack").select("nodes", "sizes", "parts", "shingles", "levels")
    return in_arrow(joined, choose, "node long, shingle long")


def _blocks(packs: DataFrame, percent: int) -> DataFrame:
    """(node, block) for every node that shares one of its rarest shingles with another."""
    rare = written(_rarest_shingles(packs, percent), "rare-shingles")
    groups = rare.groupBy("shingle").agg(F.min("node").alias("v"), F.max("node").alias("_most")).where("v <> _most")
    edges = rare.join(groups, "shingle").select(F.col("node").alias("u"), "v").where("u <> v").distinct()
    return components(edges).select("node", F.col("component").alias("block"))


def _likely(
    docs: DataFrame, members: DataFrame, number: Callable[[Column, Column], Column] = lambda doc_id, text: doc_id, how: str = "left_semi"
) -> DataFrame:
    """Documents that may be members, by a bitmap of hashed ids that always has 8 MB at
    most. It keeps the texts of nearly all others out of the join that follows. With
    "left_anti" the documents that are surely no members."""

    def place(doc_id: Column) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(doc_id), F.lit(MEMBER_BITS)) + 1
        return F.bitmap_bucket_number(at), F.bitmap_bit_position(at)

    bucket, bit = place(F.col("doc_id"))
    marks = members.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")).alias("mark")
    bucket, bit = place(number(F.col("doc.doc_id"), F.col("doc.text")))
    byte = F.conv(F.hex(F.substr("mark.bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.alias("doc").join(F.broadcast(marks), (bucket == F.col("mark.bucket")) & marked, how)


def _links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges (u, v) that connect all similar nodes. ``members`` has node, block, doc_id and n_shingles."""
    parts = F.ceil(F.greatest(F.count("*") / PART, F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    parts = members.groupBy("block").agg(parts.alias("parts"))
    own = F.pmod(F.hash("node"), F.col("parts"))
    dealt = members.join(parts, "block").withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("doc_id", "node", "block", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    texts = _padded(_likely(docs.select("doc_id", "text"), members).join(dealt, "doc_id"), "node", "block", "part", "a", "b")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets, found = [], []
        for _, sizes, shingles in shingle_sets(table["text"].chunk(0)):
            sets += np.split(shingles, np.cumsum(sizes)[:-1])
            found.append(_nodes(sizes, shingles))
        nodes, part = table["node"].to_numpy(), table["part"].to_numpy()
        # Where an id is used by several texts, only the node's own text counts.
        own = np.flatnonzero(nodes == np.concatenate(found))
        sets, nodes, part = [sets[i] for i in own], nodes[own], part[own]
        labels = linked(sets, percent, part != part.min())
        first = np.unique(labels, return_index=True)
        others = nodes[first[1]][np.searchsorted(first[0], labels)]
        return pa.table({"u": nodes[nodes != others], "v": others[nodes != others]})

    return texts.groupBy("block", "a", "b").applyInArrow(compare, "u long, v long")


def similar_texts(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest doc_id it is linked
    with, directly or through others. Two documents are linked when their sets' Jaccard
    similarity is at least ``percent`` hundredths."""
    packs = written(packed_sets(docs, percent), "shingle-sets")
    rows = packs.select(F.inline(F.arrays_zip("ids", "nodes", "sizes"))).toDF("doc_id", "node", "n_shingles")
    named = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node")
    nodes = written(named.agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")), "shingle-nodes")
    members = written(_blocks(packs, percent).join(nodes, "node"), "blocks")
    joined = components(_links(docs, members, percent))
    groups = nodes.join(joined, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(least, "component").select("node", "component_id")
    found = rows.join(named, "node", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return found.select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id. Rows without an
    id rank last; of rows that repeat both id and text one stays."""
    number = lambda doc_id, text: F.coalesce(doc_id, F.xxhash64(text).bitwiseOR(F.lit(2**62)).bitwiseAND(F.lit(2**63 - 1)))
    found = similar_texts(docs.select(number(F.col("doc_id"), F.col("text")).alias("doc_id"), "text"), percent)
    own = F.max(F.col("doc_id") == F.col("component_id")).alias("own")
    ids = written(found.groupBy("doc_id").agg(own, F.count("*").alias("n")), "single-copies")
    # Most documents have no copy; they stay without being joined.
    copied = ids.where("n > 1 OR NOT own")
    same = number(F.col("doc.doc_id"), F.col("doc.text")) == F.col("kept.doc_id")
    first = _likely(docs, copied, number).alias("doc").join(ids.where("own").alias("kept"), same, "left_semi")
    return _likely(docs, copied, number, "left_anti").unionByName(first.dropDuplicates(["doc_id", "text"]))
