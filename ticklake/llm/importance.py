"""Documents drawn by how much their words look like those of a target (importance
resampling on hashed word n-grams).

Words and pairs of neighbouring words fall into ``BUCKETS`` buckets. A bucket's gain is the
log ratio, in thousandths, of its share of the target's features to its share of the
documents'. A document's weight is the mean gain of its features; a draw without
replacement takes the highest weights after Gumbel noise that depends on the id alone.

Texts are read twice, once to count and once to weigh, and never shuffled. Arrow kernels
cut them into words; each batch hashes a word or a pair once, however often it occurs.

Defined results: a null text, or one without words, has no features and weight 0. Repeated
rows are documents of their own; rows with a null id share one noise value. Rows that tie
in score and id are ranked by weight and number of features. Extra columns are ignored. An
empty target or empty documents give gains from the added counts alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.files import in_arrow, written

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: What separates words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts go through the kernels in slices of this size, so memory doesn't grow with a batch.
SLICE_BYTES = 8_000_000


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``SLICE_BYTES``, or of one longer text."""
    size = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).cumsum()
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


def bucket_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and then of all pairs, the text each belongs to, and the number
    of words of each text."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    words, owner = pc.filter(words, real).dictionary_encode(), np.asarray(pc.filter(owner, real))
    index = np.asarray(words.indices).astype(np.int64)
    spelt = [word.encode() for word in words.dictionary.to_pylist()]
    crc = np.fromiter(map(zlib.crc32, spelt), np.int64, len(spelt))

    together = owner[:-1] == owner[1:]
    pairs, places = np.unique((index[:-1] * len(spelt) + index[1:])[together], return_inverse=True)
    first, second = np.divmod(pairs, max(len(spelt), 1))
    # A checksum goes on where that of the first word and the space ended.
    begun = [zlib.crc32(b" ", start) for start in crc.tolist()]
    pair_crc = map(zlib.crc32, map(spelt.__getitem__, second.tolist()), map(begun.__getitem__, first.tolist()))
    pair_crc = np.fromiter(pair_crc, np.int64, len(pairs))

    buckets = np.concatenate([(crc % BUCKETS)[index], (pair_crc % BUCKETS)[places]])
    return buckets, np.concatenate([owner, owner[:-1][together]]), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for some in _slices(batch["text"]):
                totals += np.bincount(bucket_features(some)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "features"])

    sums = in_arrow(texts.select("text"), count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # One row for each bucket.
        totals[row.bucket] = row.features
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket, in thousandths, rounded down."""
    ratio = (target + 1) * float(documents.sum() + BUCKETS) / ((documents + 1) * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for some in _slices(batch["text"]):
                buckets, owner, n_words = bucket_features(some)
                n_features = np.bincount(owner, minlength=len(some))
                total = np.bincount(owner, gains[buckets], len(some)).astype(np.int64)
                columns = n_words, n_features, total // np.maximum(n_features, 1)
                ids = batch["doc_id"].slice(start, len(some))
                start += len(some)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return in_arrow(docs.select("doc_id", "text"), weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked(scored: DataFrame, min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of documents with enough words.

    A rank is the number of documents with higher scores plus the place among equal
    scores, so no task sorts more than the documents of one score. Scores are whole
    numbers of a few tens of thousands at most, however many documents there are.
    """
    scored = scored.withColumn("long_enough", F.col("n_words") >= min_words)
    sizes = scored.where("long_enough").groupBy("score").agg(F.count("*").alias("here"))
    above = F.sum("here").over(Window.orderBy(F.desc("score"))) - F.col("here")
    drawn = F.floor(F.sum("here").over(Window.partitionBy()) * percent / 100)
    places = sizes.select("score", above.alias("above"), drawn.alias("drawn")).where("above < drawn")
    alike = Window.partitionBy("score", "long_enough").orderBy(F.asc_nulls_last("doc_id"), "weight", "n_features")
    place = F.col("above") + F.row_number().over(alike)
    rank = F.when(F.col("long_enough") & (place <= F.col("drawn")), place)
    return scored.join(F.broadcast(places), "score", "left").select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, seed: int = SEED, min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document;
    ``rank`` is null for those not drawn."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = weights(docs, gains).withColumn("score", F.col("weight") + noise)
    return ranked(written(scored, "importance"), min_words, percent)
