"""Benchmark decontamination with an FM-index over each shard of the corpus.

The benchmark's phrases are cut into parts of bounded size, written once to the shared
folder. A shard's words become numbers: each word that occurs in the benchmark has its own,
and runs of such words long enough to hold a phrase are kept, with a divider after each. The
shard's FM-index is the Burrows-Wheeler transform of that sequence in a wavelet tree, with
every eighth suffix position. One part after another, all phrases are searched backwards
together, one word a step, by ranks in the tree. Occurrences are followed to the next stored
position, and the spans of all parts are merged into the words that are hit.

Defined results: words are runs of letters and digits, A-Z in lower case; a null text has
none and is clean; an item shorter than the window is one phrase, an item without words
none; equal items are all named; repeated rows and null ids keep a row each; extra columns
are ignored; with an empty benchmark every document is clean.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import pickle
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.files import in_arrow, new_folder, open_store

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
#: A document is contaminated when at least one in this many of its words is hit.
HIT_SHARE = 20
#: Phrases that a task holds at a time, and about the bytes of benchmark text they come from.
PART_PHRASES = 400_000
PART_BYTES = 2_500_000
SHARD_WORDS = 1_000_000
SAMPLED = 8


def _lower(text: str) -> str:
    """ASCII letters in lower case; other letters, and all positions, stay as they are."""
    return text.encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return WORD.findall(_lower(text)) if text else []


class WaveletTree:
    """Ranks of any number in a sequence: a bit vector for each binary digit, each with the
    count of ones before every position."""

    def __init__(self, values: np.ndarray, digits: int):
        self.digits, self.ones, self.zeros = digits, [], []
        for digit in reversed(range(digits)):
            bits = (values >> digit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, numbers: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each number occurs before the position given with it."""
        start, end = np.zeros_like(before), before
        for level, digit in enumerate(reversed(range(self.digits))):
            ones, one = self.ones[level], ((numbers >> digit) & 1).astype(bool)
            a, b = ones[start], ones[end]
            start = np.where(one, self.zeros[level] + a, start - a)
            end = np.where(one, self.zeros[level] + b, end - b)
        return end - start


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the sorted length; only
    suffixes that still tie are sorted again."""
    n = len(values)
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], values[order][1:] != values[order][:-1]])
    starts = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = starts
    length = 1
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_):
        tied = order[open_]
        after = tied + length
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[tied] * (n + 2) + following
        by = np.argsort(keys, kind="stable")
        tied, keys = tied[by], keys[by]
        order[open_] = tied
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[tied] = open_[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
        open_ = open_[~(new & np.append(new[1:], True))]
        length *= 2
    return order


class FMIndex:
    """Finds phrases in a sequence of numbers from 1 on."""

    def __init__(self, values: np.ndarray, largest: int):
        values = np.append(values, 0)
        order = suffix_order(values)
        self.size = len(values)
        self.last = values[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=largest + 1))])
        self.tree = WaveletTree(self.last, max(1, int(largest).bit_length()))
        self.sampled = order % SAMPLED == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases`` (aligned right, so its last word is in the last
        column) the first and last row of the index that start with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(phrases.shape[1]):
            going = np.flatnonzero((lengths > step) & (low < high))
            word = phrases[going, -1 - step]
            low[going] = self.below[word] + self.tree.rank(word, low[going])
            high[going] = self.below[word] + self.tree.rank(word, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in the given rows of the index."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        going = np.flatnonzero(~self.sampled[rows])
        while len(going):
            word = self.last[rows[going]]
            rows[going] = self.below[word] + self.tree.rank(word, rows[going])
            steps[going] += 1
            going = going[~self.sampled[rows[going]]]
        return self.samples[self.sample_rank[rows]] + steps


@dataclass
class Phrases:
    """One part of the benchmark's phrases, each once, and the items of each."""

    #: The word with number i is ``words[i - 1]``; 0 fills up rows of short phrases.
    words: list[str]
    rows: np.ndarray
    #: By word, the length of the shortest phrase with it.
    shortest: np.ndarray
    names: list[str]
    #: Phrase i belongs to the items ``owners[first[i] : first[i + 1]]``, by their place in ``names``.
    first: np.ndarray
    owners: np.ndarray

    @staticmethod
    def of(items: list[tuple[str, list[str]]], window: int) -> Phrases:
        """``items`` are names with their words, at least one each."""
        numbers: defaultdict[str, int] = defaultdict(itertools.count(1).__next__)
        names: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        rows, owners = [], []
        for name, words in items:
            own = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            own = np.concatenate([np.zeros(max(0, window - len(own)), np.int32), own])
            rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
            owners.append(np.full(len(rows[-1]), names[name]))
        rows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)], axis=1), axis=0)
        shortest = np.full(len(numbers) + 1, window)
        np.minimum.at(shortest, rows, np.count_nonzero(rows, axis=1)[:, None])
        return Phrases(list(numbers), rows, shortest[1:], list(names), np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), pairs[:, 1])


def _cut(batches: Iterator[pa.RecordBatch], window: int, most: int) -> Iterator[Phrases]:
    """The phrases of all items in parts of at most ``most``; a long item is dealt to several."""
    items, held = [], 0
    for batch in batches:
        for name, text in zip(batch.column("item_id"), batch.column("text")):
            words, start = words_of(text.as_py()), 0
            while start < len(words) and (start == 0 or start + window <= len(words)):
                taken = words[start : start + most - held + window - 1]
                items.append((str(name.as_py()), taken))
                phrases = max(1, len(taken) - window + 1)
                held, start = held + phrases, start + phrases
                if held >= most:
                    yield Phrases.of(items, window)
                    items, held = [], 0
    if items:
        yield Phrases.of(items, window)


def write_phrases(benchmark: DataFrame, window: int = WINDOW) -> list[str]:
    """Write the benchmark's phrases to a new shared folder; returns the files, one a part."""
    folder, most = new_folder(benchmark.sparkSession, "benchmark-phrases"), PART_PHRASES

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _cut(batches, window, most):
            path = os.path.join(folder, uuid.uuid4().hex)
            store, name = open_store(path)
            store.create_dir(os.path.dirname(name), recursive=True)
            with store.open_output_stream(name) as out:
                out.write(pickle.dumps(phrases, protocol=5))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Small files of a benchmark share a part, since every shard is searched with each.
    few = benchmark.select("item_id", "text").coalesce(1 + size // PART_BYTES)
    return sorted(r.path for r in in_arrow(few, write, "path string").collect())


@lru_cache(maxsize=1)
def _read_phrases(path: str) -> Phrases:
    store, name = open_store(path)
    with store.open_input_stream(name) as file:
        return pickle.loads(file.read())


def _shard_hits(texts: list[np.ndarray], numbers: dict[str, int], parts: list[str]) -> tuple[list[np.ndarray], list[set[str]]]:
    """For each document of a shard whether each of its words is hit, and the items that hit
    it. ``numbers`` has the shard's words, from 2 on."""
    items: list[set[str]] = [set() for _ in texts]
    ends = np.cumsum([len(t) + 1 for t in texts])
    # Number 1 divides documents and stands for words the benchmark does not know.
    divider = np.ones(1, np.int32)
    words = np.concatenate([part for t in texts for part in (t, divider)])
    cover = np.zeros(len(words) + 1, np.int32)

    def result() -> tuple[list[np.ndarray], list[set[str]]]:
        return [hit[:-1] for hit in np.split(np.cumsum(cover[:-1]) > 0, ends[:-1])], items

    def in_shard(phrases: Phrases) -> np.ndarray:
        return np.fromiter((numbers.get(w, 1) for w in phrases.words), np.int32, len(phrases.words))

    never = np.iinfo(np.int32).max
    shortest = np.full(len(numbers) + 2, never, np.int32)
    for path in parts:
        phrases = _read_phrases(path)
        own = in_shard(phrases)
        shortest[own] = np.minimum(shortest[own], phrases.shortest)
    shortest[:2] = never
    known = shortest < never
    renumbered = np.where(known, np.cumsum(known) + 1, 1).astype(np.int32)
    words, shortest = renumbered[words], np.concatenate([shortest[:2], shortest[known]])

    edge = np.flatnonzero(words == 1)
    run = np.diff(edge, prepend=-1)
    # A run stays whole if any of its words may start or continue a phrase that fits in it;
    # the divider after it, which no phrase holds, never may.
    keep = np.minimum.reduceat(shortest[words], edge - run + 1) < run
    places = np.flatnonzero(np.repeat(keep, run))
    if not len(places):
        return result()
    index = FMIndex(words[places], len(shortest))
    for path in parts:
        phrases = _read_phrases(path)
        rows = np.concatenate([[0], renumbered[in_shard(phrases)]])[phrases.rows]
        complete = np.flatnonzero((rows != 1).all(axis=1))
        rows = rows[complete]
        lengths = np.count_nonzero(rows, axis=1)
        low, high = index.search(rows, lengths)
        times = high - low
        which = np.repeat(np.arange(len(times)), times)
        found = np.repeat(low - np.concatenate([[0], np.cumsum(times)])[:-1], times) + np.arange(len(which))
        starts = places[index.locate(found)]
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + lengths[which], -1)
        owner = np.searchsorted(ends, starts, side="right")
        for doc, phrase in np.unique(np.stack([owner, complete[which]], axis=1), axis=0).tolist():
            items[doc].update(phrases.names[i] for i in phrases.owners[phrases.first[phrase] : phrases.first[phrase + 1]])
    return result()


def _shards(batches: Iterator[pa.RecordBatch], parts: list[str]) -> Iterator[tuple[pa.Table, list[np.ndarray], list[set[str]]]]:
    """The rows in shards of about ``SHARD_WORDS`` words; for each row whether each of its
    words is hit, and the items that hit it."""

    def numbering() -> defaultdict[str, int]:
        return defaultdict(itertools.count(2).__next__)

    rows, texts, held, numbers = [], [], 0, numbering()
    for batch in batches:
        first = 0
        for i, text in enumerate(batch.column("text")):
            words = words_of(text.as_py())
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            held += len(words) + 1
            if held >= SHARD_WORDS:
                rows.append(batch.slice(first, i + 1 - first))
                yield pa.Table.from_batches(rows), *_shard_hits(texts, numbers, parts)
                first, rows, texts, held, numbers = i + 1, [], [], 0, numbering()
        if first < batch.num_rows:
            rows.append(batch.slice(first))
    if texts:
        yield pa.Table.from_batches(rows), *_shard_hits(texts, numbers, parts)


def _contaminated(hit: np.ndarray) -> bool:
    return bool(hit.any()) and HIT_SHARE * int(hit.sum()) >= len(hit)


def _spans(text: str | None, hit: np.ndarray) -> str:
    """``start:end`` of every unbroken run of hit words, in characters, joined by commas."""
    if not hit.any():
        return ""
    places = [m.span() for m in WORD.finditer(_lower(text))]
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return ",".join(f"{places[a][0]}:{places[b - 1][1]}" for a, b in zip(edges[::2], edges[1::2]))


def removal_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the columns of ``contamination`` and ``spans``, the merged passages to
    remove as ``start:end`` in characters; no shuffle."""
    parts = write_phrases(benchmark, window)
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hits, items in _shards(batches, parts):
            digests = [hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items]
            counts = [pa.array(x, pa.int64()) for x in ([len(h) for h in hits], [int(h.sum()) for h in hits], [len(i) for i in items])]
            spans = [_spans(text.as_py() if hit.any() else None, hit) for text, hit in zip(rows["text"], hits)]
            yield from pa.table([rows["doc_id"], *counts, pa.array(digests), pa.array(map(_contaminated, hits)), pa.array(spans)], names).to_batches()

    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, spans string"
    return in_arrow(docs.select(F.col("doc_id").cast("long"), "text"), judge, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 and contaminated; no shuffle."""
    return removal_spans(docs, benchmark, window).drop("spans")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged. Each row is
    judged by its own text, also where ids are null or repeated; no shuffle."""
    parts = write_phrases(benchmark, window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hits, _ in _shards(batches, parts):
            yield from rows.filter(pa.array([not _contaminated(hit) for hit in hits], pa.bool_())).to_batches()

    return in_arrow(docs, keep, docs.schema)
