import random

from pyspark.sql import functions as F

from ticklake.llm import fingerprints as fp


def test_likeness_is_near_jaccard(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    runs = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    rows = []
    for n in (3, 8, 40, 400, 3000):
        for share in (0.0, 0.1, 0.5, 1.0):
            a = [word() for _ in range(n)]
            b = a[: int(n * (1 - share))] + [word() for _ in range(n - int(n * (1 - share)))]
            a, b = " ".join(a), " ".join(b)
            rows.append((a, b, len(runs(a) & runs(b)) / len(runs(a) | runs(b))))
    out = spark.createDataFrame(rows, "a string, b string, j double").select("j", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("e")).collect()
    errors = [abs(r.j - r.e) for r in out]
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.05
    assert all(r.e == 1.0 for r in out if r.j == 1.0)


def test_odd_texts(spark):
    texts = [None, "", "  \n ", "one", "one two", "x " * 20000, "a  b\nc\td e", "a b c d e"]
    out = [r[0] for r in spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, i int").orderBy("i").select(fp.as_text(fp.fingerprint(F.col("text")))).collect()]
    assert out[0] == out[1] == out[2] and out[6] == out[7]
    assert len({*out}) == 5 and {len(x) for x in out} == {fp.BINS * fp.KEPT_BITS // 4}
