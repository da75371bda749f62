import random

import numpy as np
import pytest

from ticklake.llm import signature_tree
from ticklake.llm import similar_texts as st
from ticklake.llm.signature_tree import linked


def plain_sets(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows, percent=80):
    sets, label = [plain_sets(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[i] if x == label[j] else x for x in label]
    least = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in label}
    return {(rows[i][0], len(sets[i]), least[label[i]]) for i in range(len(rows))}


def made_up_texts(seed):
    """Groups of copies with more or less changed words, a common passage, and odd texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two three four five", "One two three four Five", "é É", "É é", "a\x85b", "x " * 9000]
    for _ in range(40):
        base = [word() for _ in range(draw.choice([5, 9, 14, 60, 300]))]
        base = base + passage if draw.random() < 0.4 else base
        for _ in range(draw.randint(1, 6)):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.02, 0.05]) else w for w in base]
            texts.append(" ".join(copy[: len(copy) - draw.choice([0, 0, 1, len(copy) // 6])]))
    draw.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed, part, shingles", [(1, 2000, 4_000_000), (2, 3, 4_000_000), (3, 2000, 500)])
def test_components_equal_all_pairs(spark, monkeypatch, seed, part, shingles):
    monkeypatch.setattr(st, "PART", part)
    monkeypatch.setattr(st, "PART_SHINGLES", shingles)
    monkeypatch.setattr(st, "PACKS_COUNTED", 2)
    monkeypatch.setattr(st, "PACK", 500)
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(3)
    assert {tuple(r) for r in st.similar_texts(docs).collect()} == plain_components(rows)


@pytest.mark.parametrize("bits", [2**30, 2**14])
def test_trees_equal_all_pairs(monkeypatch, bits):
    monkeypatch.setattr(signature_tree, "TREE_BITS", bits)
    draw = np.random.default_rng(5)
    bases = [draw.integers(0, 2**48, draw.integers(1, 300), dtype=np.uint64) for _ in range(30)]
    sets = [np.unique(b[draw.random(len(b)) < draw.choice([0.85, 0.95, 1.1])]) for b in bases for _ in range(6)]
    sets = [s for s in sets if len(s)]
    plain = np.arange(len(sets))
    for i in range(len(sets)):
        for j in range(i):
            n = len(np.intersect1d(sets[i], sets[j]))
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                plain[plain == plain[i]] = plain[j]
    got = linked(sets, 80)
    assert ((got[:, None] == got) == (plain[:, None] == plain)).all()


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text), (8, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in st.similar_texts(docs).collect()) == [(0, 5), (5, 5), (5, 5), (8, 8), (9, 5)]
    assert sorted(r.doc_id for r in st.without_near_copies(docs).collect()) == [5, 8]
    assert st.similar_texts(docs.where("doc_id < 0")).count() == 0


def test_rows_without_id_stay_unless_they_are_copies(spark):
    other = "i j k l m n o p"
    rows = [(None, "a b c d e f g h"), (4, "a b c d e f g h"), (None, other), (None, other), (7, "q r s t u"), (7, "v w x y z"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(str, (tuple(r) for r in st.without_near_copies(docs).collect())))
    assert kept == sorted(map(str, [rows[1], rows[2], rows[4], rows[5], rows[6]]))
