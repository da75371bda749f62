"""The whole pipeline on a small made-up corpus in which every document's fate is known."""

import random

import corpus_pipeline
from ticklake.llm.files import written

WORDS = {
    "en": "the house and a river with many people who were walking through old streets while children played near water",
    "de": "das haus und ein fluss mit vielen menschen die durch alte strassen gingen und kinder spielten nahe am wasser",
}
CLEAN, COPIES, QUOTING, UNREADABLE = range(160), range(200, 212), range(300, 306), range(400, 404)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    draw = random.Random(8)
    text = lambda lang, n: " ".join(draw.choices(WORDS[lang].split(), k=n))
    benchmark = [(i, text("en", 30)) for i in range(5)]
    docs = {i: (text(("en", "de")[i % 2], 120), ("en", "de")[i % 2], "web" if i % 3 else "books") for i in CLEAN}
    for i in COPIES:
        # Half are exact copies, half end in another word; twelve of them have one original.
        docs[i] = (docs[0][0] + (" indeed" if i % 2 else ""), "en", "web")
    for i in QUOTING:
        docs[i] = (f"{text('en', 40)} {benchmark[i % 5][1]} {text('en', 40)}", "en", "web")
    for i in UNREADABLE:
        docs[i] = (["", None, "1234 5678 !!", "--- 99"][i % 4], "en", "web")
    return [(i, *row, len(row[0] or "")) for i, row in docs.items()], benchmark


def test_every_stage_takes_what_it_should(spark, scratch):
    rows, benchmark = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs, columns = spark.read.parquet(scratch + "/documents.parquet"), [f.split()[0] for f in SCHEMA.split(", ")]
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns, name
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)), name
        kept.append(set(ids))
    assert kept[0] == {*CLEAN, *COPIES, *QUOTING}
    assert kept[1] == {*CLEAN, *QUOTING}
    assert kept[2] == set(CLEAN)
    assert kept[3] and kept[3] <= kept[2]

    tokens = corpus_pipeline.run(spark, scratch).orderBy("doc_id").collect()
    assert {r.doc_id for r in tokens} == kept[3]
    assert [r.start for r in tokens] == [sum(t.n_tokens for t in tokens[:i]) for i in range(len(tokens))]
