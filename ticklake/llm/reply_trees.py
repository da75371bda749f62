"""Conversations from reply trees: one formatted text for each chosen root-to-leaf path.

Every message names the message it replies to. The table is joined with itself: after round
k each message knows its ancestor 2^k steps up and the scores on the way, so a thread of a
thousand replies takes ten rounds and no round works on whole texts. Branches of a tree are
ranked by the sum of their messages' scores. Only the paths of the best are then listed, by
the same steps, and written in a chat template:

    system      <SYS>text</SYS>
    user        [INST]text[/INST]
    assistant   <s>text</s>
    other       [ROLE]name[/ROLE][TEXT]text[/TEXT]

A control string inside a text gets a backslash after its first character, and one that
already has backslashes there gets one more, so reading back restores every text exactly.
The loss mask holds the places of the assistant texts.

Defined results: a null text or role counts as empty; exact copies of a message count once
in a tree (a flat conversation keeps all its rows); of different messages with one id in a
tree the smallest is kept; a parent that is missing, or is not an earlier message than its
reply, makes the reply a root; score ties go to the branch with the smallest leaf id;
extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.files import written

CONTROLS = r"/?(?:SYS|INST|ROLE|TEXT|s)[\]>]"
TURN = r"(?s)<SYS>.*?</SYS>|\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE\].*?\[/ROLE\]\[TEXT\].*?\[/TEXT\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]\\*)(?={CONTROLS})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]\\*)\\(?={CONTROLS})", "$1")


def as_trees(turns: DataFrame) -> DataFrame:
    """A flat conversation as a tree with one path: rows ordered by turn, and among equal
    turns by role and text; each replies to the row before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select(
        F.col("conv_id").alias("tree_id"), node.alias("node_id"), "role", "text", F.lit(1.0).alias("score")
    ).withColumn("parent_id", F.col("node_id") - 1)


def _links(messages: DataFrame) -> DataFrame:
    """(tree_id, node_id, parent_id, score): parents that exist and come first, else null."""
    nodes = messages.select("tree_id", "node_id", "parent_id", "score")
    known = nodes.select(F.col("tree_id").alias("t"), F.col("node_id").alias("p"))
    earlier = F.col("p").eqNullSafe(F.col("parent_id")) & F.col("t").eqNullSafe(F.col("tree_id")) & (F.col("p") < F.col("node_id"))
    return nodes.join(known, earlier, "left").select("tree_id", "node_id", F.col("p").alias("parent_id"), "score")


def _climbs(links: DataFrame) -> list[DataFrame]:
    """Tables of (tree_id, node_id, above, total), one for each power of two: ``above`` is the
    node's ancestor that many steps up, null beyond the root, and ``total`` the scores from
    the node up to, but without, ``above``. In the last one every node has reached its root."""
    score = F.coalesce("score", F.lit(0.0)).alias("total")
    climbs = [links.select("tree_id", "node_id", F.col("parent_id").alias("above"), score)]
    while not (going := climbs[-1].where(F.col("above").isNotNull())).isEmpty():
        a, b = going.alias("a"), climbs[-1].alias("b")
        met = F.col("a.tree_id").eqNullSafe(F.col("b.tree_id")) & (F.col("a.above") == F.col("b.node_id"))
        twice = a.join(b, met).select("a.tree_id", "a.node_id", "b.above", (F.col("a.total") + F.col("b.total")).alias("total"))
        climbs.append(written(climbs[-1].where(F.col("above").isNull()).unionByName(twice), "reply-climbs"))
    return climbs


def best_branches(links: DataFrame, branches: int) -> DataFrame:
    """(tree_id, leaf_id, rank, node_id, up): the ``branches`` best leaves of each tree, ranked
    from 1, with themselves and all their ancestors; ``up`` is the number of steps between.

    Leaves are ranked by the scores of their whole path before any path is listed, so the
    rows are those of the chosen paths, however many branches a tree has."""
    climbs = _climbs(links)
    parents = links.where(F.col("parent_id").isNotNull()).select("tree_id", F.col("parent_id").alias("node_id")).distinct()
    same = climbs[-1]["tree_id"].eqNullSafe(parents["tree_id"]) & (climbs[-1]["node_id"] == parents["node_id"])
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("total"), "node_id"))
    leaves = climbs[-1].join(parents, same, "left_anti").withColumn("rank", rank).where(F.col("rank") <= branches)
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "rank", "node_id", F.lit(0).alias("up"))
    # The longest steps come first: most rows are then made by the last, shortest ones.
    for power in reversed(range(len(climbs) - 1)):
        a, b = paths.alias("a"), climbs[power].where(F.col("above").isNotNull()).alias("b")
        met = F.col("a.tree_id").eqNullSafe(F.col("b.tree_id")) & (F.col("a.node_id") == F.col("b.node_id"))
        here = F.struct(F.col("a.node_id").alias("node_id"), F.col("a.up").alias("up"))
        there = F.struct(F.col("b.above").alias("node_id"), (F.col("a.up") + 2**power).alias("up"))
        places = F.when(F.col("b.above").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = a.join(b, met, "left").select("a.tree_id", "a.leaf_id", "a.rank", F.inline(places))
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, rank, formatted, loss_spans) for the best branches of each tree.

    ``messages`` has tree_id, node_id, parent_id, role, text and score. ``loss_spans`` are
    (start, end) places in ``formatted``, in code points, end exclusive.
    """
    named = messages.select("tree_id", "node_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score")
    content = F.min(F.struct("parent_id", "role", "text", "score")).alias("m")
    unique = written(named.groupBy("tree_id", "node_id").agg(content).select("tree_id", "node_id", "m.*"), "messages")
    links = written(_links(unique), "reply-links")
    chosen = best_branches(links, branches)

    text, role = escape(F.col("text")), F.col("role")
    opening = (
        F.when(role == "system", F.lit("<SYS>")).when(role == "user", F.lit("[INST]")).when(role == "assistant", F.lit("<s>"))
        .otherwise(F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE][TEXT]")))
    )
    closing = (
        F.when(role == "system", F.lit("</SYS>")).when(role == "user", F.lit("[/INST]")).when(role == "assistant", F.lit("</s>"))
        .otherwise(F.lit("[/TEXT]"))
    )
    turns = unique.select(F.col("tree_id").alias("t"), F.col("node_id").alias("n"), role, opening.alias("opening"), text.alias("body"), closing.alias("closing"))
    met = F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("node_id") == F.col("n"))
    path = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up"))
    size = F.length("opening") + F.length("body") + F.length("closing")
    placed = chosen.join(turns, met).withColumn("ends", F.sum(size).over(path))
    end = F.col("ends") - F.length("closing")
    span = F.when(role == "assistant", F.struct((end - F.length("body")).alias("start"), end.alias("end")))
    parts = F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("place"), F.concat("opening", "body", "closing").alias("turn"))))
    return placed.groupBy("tree_id", "leaf_id", "rank").agg(
        F.concat_ws("", F.transform(parts, lambda p: p["turn"])).alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def turn(part: Column) -> Column:
        def between(opening: str, closing: str) -> Column:
            return unescape(F.substr(part, F.lit(len(opening) + 1), F.length(part) - len(opening + closing)))

        inner = F.substr(part, F.lit(7), F.length(part) - 13)
        role = F.substring_index(inner, "[/ROLE][TEXT]", 1)
        other = F.struct(unescape(role).alias("role"), unescape(F.substr(inner, F.length(role) + 14, F.length(inner))).alias("text"))
        kinds = (("system", "<SYS>", "</SYS>"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"))
        out = F.when(F.startswith(part, F.lit("[ROLE]")), other)
        for name, opening, closing in kinds:
            out = out.when(F.startswith(part, F.lit(opening)), F.struct(F.lit(name).alias("role"), between(opening, closing).alias("text")))
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def summarise(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the formatted text."""
    loss = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    read = formatted.select(F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"), F.concat_ws("", loss).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format flat conversations (conv_id, turn, role, text) and summarise the result."""
    return summarise(format_trees(as_trees(turns)))
