"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed character n-grams, weighted by TF-IDF and scaled to
length 1. Each language has a few centroids, found by clustering its labelled texts, and a
text takes the language of the centroid with the largest cosine. A text that is too far
from every centroid is rejected.

Defined results: null texts and texts without a letter are ``und`` with score 0 and are
rejected; ties go to the language that sorts first; repeated rows and null ids are kept;
without any labelled text every row is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.files import in_arrow

UNDETERMINED = "und"
DIMENSIONS = 4096
#: Labelled texts used for each language at most; a hash of id and text picks them.
TEXTS_PER_LANGUAGE = 400
CENTROIDS = 4
#: A text is rejected below this share of the similarity that nearly all labelled texts of its language reach.
SLACK = 0.5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the text's hashed 2- and 3-letter sequences, word ends included; None
    without a letter. Digits and marks count as white space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    known = _letters()[codes]
    if not known.any():
        return None
    codes = np.where(known, codes, np.uint32(32))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] ^ codes[2:] * np.uint32(0xC2B2AE3D)
    some = known[:-1] | known[1:]
    found = np.concatenate([pairs[some], triples[some[:-1] | known[2:]]])
    found *= np.uint32(0x27D4EB2F)
    return np.bincount(found >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


@dataclass
class Centroids:
    """``languages[i]`` is the language of row i of ``centres``; ``floors[i]`` the least
    similarity that is accepted there."""

    languages: list[str]
    centres: np.ndarray
    floors: np.ndarray
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.sqrt(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def nearest(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Per text its language, cosine and whether it is rejected."""
        counts = [ngram_counts(text) if text and self.languages else None for text in texts]
        rows = [c for c in counts if c is not None]
        if not rows:
            return [(UNDETERMINED, 0.0, True)] * len(texts)
        cosines = self.vectors(np.array(rows)) @ self.centres.T
        best = iter(zip(cosines.argmax(axis=1).tolist(), cosines.max(axis=1).tolist()))
        out = []
        for c in counts:
            if c is None:
                out.append((UNDETERMINED, 0.0, True))
            else:
                i, cosine = next(best)
                out.append((self.languages[i], min(1.0, max(0.0, cosine)), cosine < self.floors[i]))
        return out


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from the vectors farthest from those already taken."""
    centres = vectors.mean(axis=0, keepdims=True)
    centres /= np.maximum(np.linalg.norm(centres), 1e-12)
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def chosen_texts(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """(lang, text) of the ``per_language`` rows of each language with the least hashes of id
    and text, or all where there are fewer; also where ids or whole rows repeat."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    usable = usable.select("lang", "text", F.xxhash64("doc_id", "text").alias("number"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("number"))
    # Limits are found without texts, so only texts near the final choice are sorted.
    least = usable.select("lang", "number").withColumn("place", place).where(F.col("place") <= per_language)
    limits = [x for r in least.groupBy("lang").agg(F.max("number").alias("limit")).collect() for x in (r["lang"], r["limit"])]
    if limits:
        usable = usable.where(F.col("number") <= F.create_map(*map(F.lit, limits))[F.col("lang")])
    return usable.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "text")


def fit_centroids(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, k: int = CENTROIDS) -> Centroids:
    """Learn from ``text`` and non-null ``lang``. At most ``per_language`` texts of each
    language are used, so what the driver receives is bounded by the number of languages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(lang, ngram_counts(text.as_py())) for lang, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            kept = [(lang, c.astype("<f4").tobytes()) for lang, c in pairs if c is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in kept], t) for i, t in ((0, pa.string()), (1, pa.binary()))], ["lang", "counts"])

    rows = sorted(map(tuple, in_arrow(chosen_texts(labelled, per_language), count, "lang string, counts binary").collect()))
    if not rows:
        nothing = np.zeros((0, DIMENSIONS), np.float32)
        return Centroids([], nothing, np.zeros(0), np.ones(DIMENSIONS, np.float32))
    counts = np.array([np.frombuffer(c, "<f4") for _, c in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = Centroids([], counts[:0], np.zeros(0), idf)
    vectors, names = model.vectors(counts), np.array([lang for lang, _ in rows])
    centres, floors = [], []
    for lang in sorted({lang for lang, _ in rows}):
        own = vectors[names == lang]
        found = _clusters(own, k)
        centres.append(found)
        model.languages += [lang] * len(found)
        floors += [SLACK * float(np.quantile((own @ found.T).max(axis=1), 0.01))] * len(found)
    model.centres, model.floors = np.vstack(centres).astype(np.float32), np.array(floors)
    return model


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every document, judged by its
    text alone; no shuffle."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                found = model.nearest(part["text"].to_pylist())
                columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "lang_pred", "score", "rejected"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return in_arrow(docs.select("doc_id", "text"), predict, schema)


def _parts(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter kept for judging the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with their columns unchanged."""
    model = fit_centroids(docs.where(~held_out()))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                yield part.filter(pa.array([not rejected for _, _, rejected in model.nearest(part["text"].to_pylist())]))

    return in_arrow(docs, keep, docs.schema)
