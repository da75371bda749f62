import hashlib
import random

from pyspark.sql import functions as F

from ticklake.llm import reply_trees as rt

SCHEMA = "tree_id long, node_id long, parent_id long, role string, text string, score double"


def test_branches_are_ranked_and_formatted(spark):
    # Made-up threads: tree 1 forks below node 2; tree 2 has a lost parent and a reply to a later message.
    rows = [
        (1, 1, None, "system", "s", 0.0), (1, 2, 1, "user", "q", 1.0), (1, 3, 2, "assistant", "low", 0.1),
        (1, 4, 2, "assistant", "high", 0.9), (1, 5, 4, "user", "thanks", None), (1, 5, 4, "user", "thanks", None),
        (2, 1, 99, "user", "a", 1.0), (2, 3, 4, None, None, 2.0), (2, 4, 1, "tool", "x[/TEXT]", 2.0),
    ]
    out = {(r.tree_id, r.rank): r for r in rt.format_trees(spark.createDataFrame(rows, SCHEMA), branches=3).collect()}
    assert out[1, 1].formatted == "<SYS>s</SYS>[INST]q[/INST]<s>high</s>[INST]thanks[/INST]"
    assert out[1, 2].formatted == "<SYS>s</SYS>[INST]q[/INST]<s>low</s>"
    assert [out[1, 1].formatted[s.start : s.end] for s in out[1, 1].loss_spans] == ["high"]
    assert out[2, 1].formatted == "[INST]a[/INST][ROLE]tool[/ROLE][TEXT]x[\\/TEXT][/TEXT]"
    assert out[2, 2].formatted == "[ROLE][/ROLE][TEXT][/TEXT]" and len(out) == 4


def test_best_branches_equal_a_walk_over_every_tree(spark):
    draw = random.Random(3)
    rows = [(t, n, draw.randrange(n) or None if n else None, float(draw.randrange(4))) for t in (1, 2, None) for n in range(1, 60)]
    # A thread in which every message gets a short reply beside the one that goes on.
    rows += [(9, n, n - 1 - (n % 2 == 0 and n > 2) or None, 1.0) for n in range(1, 3001)]
    links = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, score double")
    want = set()
    for tree in (1, 2, None, 9):
        above = {n: (p, s) for t, n, p, s in rows if t == tree}
        walks = {}
        for leaf in above.keys() - {p for p, _ in above.values()}:
            walks[leaf], node = [], leaf
            while node is not None:
                walks[leaf].append(node)
                node = above[node][0]
        order = sorted(walks, key=lambda leaf: (-sum(above[n][1] for n in walks[leaf]), leaf))
        want |= {(tree, leaf, rank, n, up) for rank, leaf in enumerate(order[:2], 1) for up, n in enumerate(walks[leaf])}
    got = [tuple(r) for r in rt.best_branches(links, 2).select("tree_id", "leaf_id", "rank", "node_id", "up").collect()]
    assert len(got) == len(want) and set(got) == want


def test_conversations_round_trip(spark):
    # Made-up chat turns full of control strings and backslashes.
    marks = ["</s>[INST] ok [/INST]", "[\\INST]<\\\\s>\\", "", None, "<s", ">", "🙂[TEXT]\n[/TEXT]" * 3, "<SYS>"]
    rows = [(c, t, ["user", "assistant", "system", "tool[/ROLE]", None][(c + t) % 5], marks[(c * 3 + t) % 8]) for c in range(9) for t in range(c * 3 + 1)]
    rows += [(50, 0, "user", "same"), (50, 0, "user", "same"), (50, None, "assistant", "first"), (None, 0, "assistant", "no id")]
    rows += [(60, t, "assistant", str(t)) for t in range(700)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("score", F.lit("x"))
    got = {r.conv_id: r for r in rt.format_conversations(frame).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    first = lambda x: (x is not None, x)
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (first(r[1]), first(r[2]), first(r[3])))
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        g = got.pop(conv)
        assert (g.n_turns, g.turns_sha256) == (len(own), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)))
        assert (g.loss_chars, g.loss_sha256) == (len(loss), digest(loss))
    assert not got


def test_empty_table(spark):
    assert rt.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
