"""Personal data in texts: fixed patterns first, then identifiers found by their context.

The fixed patterns (email, IP address, payment card, phone number) give exact spans. They
are also seeds of a bootstrap over the whole corpus, together with random-looking strings,
as keys and tokens are. Every string with a digit that is no short number, in one piece or
in groups of digits, is an instance and tied to two patterns: the word and marks before it,
and its own shape. A pattern is trusted as far as its instances are known identifiers, an
instance as far as its best pattern is; a few rounds spread that trust from the seeds.
Instances that end above the threshold are reported too, as kind ``id``: a card number with
a wrong digit, say, or a short password where others have long tokens.

All of it is DataFrame work. Texts are searched in one pass and never shuffled; a match
becomes a row of its own, and windows over one document's matches turn the gaps between
them into positions and find overlaps, so time grows with the number of matches.

Defined results: a null text counts as empty and has no spans; repeated rows and repeated
or null ids keep a row each; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.files import written

#: In the order in which equal starts are listed. A match begins where its run of
#: characters begins or where the last match ended, so no run is scanned twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A short test that every text with a match passes; it spares most texts the full search.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Strings that may be identifiers: six letters or digits or more, a digit among the first
#: few parts, and at most one other mark between two.
INSTANCE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+(?:[^\sA-Za-z0-9=][A-Za-z]*+){0,3}+[0-9])[A-Za-z0-9](?:[^\sA-Za-z0-9=]?[A-Za-z0-9]){5,}+"
#: Digits in groups, with single spaces, hyphens and brackets between them.
GROUPED = r"(?:\((?=[0-9]++\)))?[0-9](?:(?:-|\)?\x20?\(?)[0-9]){5,}+"
#: Keys and tokens, unlike words and numbers, switch between letters and digits again and again.
RANDOM = r"^(?=.{20})(?:[A-Za-z]+[0-9]+|[0-9]+[A-Za-z]+){4}"

CONFIDENCE = 0.5
#: Unseen instances count this much more in a pattern's trust than they are, so rare patterns start low.
PRIOR = 1.0
ROUNDS = 3
#: How far before a value its context reaches, and how much of a long value is compared as it is.
CONTEXT_CHARS = 32
VALUE_CHARS = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(value: Column, kind: str) -> Column:
    digits = _digits(value)
    n = F.length(digits)
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)"
        return F.rlike(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return F.when(n.between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    return F.contains(value, F.lit(" ")) if kind == "grouped" else F.lit(True)


def _patterns(value: Column, between: Column, kind: str) -> Column:
    """The two patterns of a match: its shape, and what stands before it."""
    shape = F.regexp_replace(F.left(value, F.lit(VALUE_CHARS)), "[A-Za-z]++[0-9][A-Za-z0-9]*+|[0-9]++[A-Za-z][A-Za-z0-9]*+", "x")
    shape = F.concat(F.lit("shape "), F.regexp_replace(shape, "[0-9]+", "9"), F.lit("/"), F.length(F.regexp_replace(value, "[^A-Za-z0-9]", "")))
    before = F.lower(F.regexp_replace(F.regexp_extract(F.right(between, F.lit(CONTEXT_CHARS)), r"([\p{L}\p{N}]++[^\p{L}\p{N}]*+|[^\p{L}\p{N}]++)$", 1), r"\s+", ""))
    patterns = F.array(shape, F.concat(F.lit("after "), before))
    # That emails often start a text says nothing about numbers that do.
    return F.when(before == "", F.slice(patterns, 1, 1)).otherwise(patterns) if kind == "email" else patterns


def matches(text: Column, pattern: str, hint: str, kind: str, kind_no: int) -> Column:
    """Leftmost non-overlapping matches in order, each with its distance from the one before."""
    parts = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def described(parts: Column) -> Column:
        def match(value: Column, i: Column) -> Column:
            between = parts["between"][i]
            name = F.when(F.length(value) <= VALUE_CHARS, value).otherwise(F.sha2(value, 256))
            return F.struct(
                F.lit(kind_no).alias("kind_no"), i.alias("i"), F.length(between).alias("gap"), F.length(value).alias("size"),
                _valid(value, kind).alias("valid"), F.rlike(value, F.lit(RANDOM)).alias("random"), name.alias("value"), _patterns(value, between, kind).alias("patterns"),
            )

        return F.transform(parts["found"], match)

    # A one-element array binds the search result, which is used at every match.
    return F.when(F.rlike(text, F.lit(hint)), F.flatten(F.transform(F.array(parts), described)))


def placed(found: DataFrame) -> DataFrame:
    """Every valid match of ``found`` (row, matches) with ``start``, ``end`` and ``base``,
    null where an instance overlaps a fixed pattern's match."""
    each = found.select("row", F.inline("matches")).repartition("row")
    so_far = Window.partitionBy("row", "kind_no").orderBy("i")
    each = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).where("valid")
    each = each.withColumn("start", F.col("end") - F.col("size")).withColumn("base", F.col("kind_no") < len(PATTERNS))
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    before, after = F.max(F.when(F.col("base"), F.col("end"))).over(earlier), F.min(F.when(F.col("base"), F.col("start"))).over(later)
    each = each.withColumns({"before": before, "after": after})
    overlaps = F.coalesce(F.col("before") > F.col("start"), F.lit(False)) | F.coalesce(F.col("after") < F.col("end"), F.lit(False))
    base = F.when(F.col("base"), True).when(~overlaps, False)
    return each.select("row", "start", "end", "kind_no", "value", "patterns", "random", base.alias("base"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def trusted_patterns(candidates: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, confidence) learned from ``candidates`` (value, seed, patterns)."""
    edges = candidates.select("value", "seed", F.explode("patterns").alias("pattern"))
    edges = written(edges.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")), "identifier-graph")
    known = edges.withColumn("trust", F.col("seed"))
    for left in range(rounds, 0, -1):
        patterns = known.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + F.lit(PRIOR))).alias("confidence"))
        if left == 1:
            return patterns
        best = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.max("confidence")).alias("trust"))
        known = edges.join(best, "value")
    return patterns


def personal_data(docs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Per document: the four counts, the digest of its base spans, and all spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    searches = [(pattern, HINTS[kind], kind) for kind, pattern in PATTERNS.items()]
    searches += [(INSTANCE, "[0-9]", "instance"), (GROUPED, r"[0-9]\)?\x20\(?[0-9]", "grouped")]
    found = F.array_compact(F.array(*[matches(text, *search, i) for i, search in enumerate(searches)]))
    # Written once: the row number then names the same row in every later step.
    found = written(docs.select("doc_id", F.flatten(found).alias("matches"), F.monotonically_increasing_id().alias("row")), "matches")
    spans = written(placed(found), "personal-data")

    seed = F.coalesce("base", F.lit(True)) | F.col("random")
    patterns = trusted_patterns(spans.select("value", seed.alias("seed"), "patterns")).where(F.col("confidence") >= confidence)
    span = ["row", "start", "end", "kind_no"]
    others = spans.where(~F.col("base"))
    trusted = others.select(*span, F.explode("patterns").alias("pattern")).join(patterns, "pattern", "left_semi")
    more = trusted.unionByName(others.where("random").select(*span, F.lit("").alias("pattern"))).select(*span).distinct()

    kinds = F.array(*[F.lit(kind) for kind in [*PATTERNS, "id", "id"]])
    every = spans.where("base").select(*span).unionByName(more)
    every = every.withColumn("span", F.struct("start", "kind_no", kinds[F.col("kind_no")].alias("kind"), "end"))
    every = every.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    every = found.select("row", "doc_id").join(every, "row", "left").withColumn("spans", F.coalesce("spans", F.array()))

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind_no"] < len(PATTERNS))
    return every.select("doc_id", *[count(kind) for kind in PATTERNS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
