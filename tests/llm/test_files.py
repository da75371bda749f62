import pyarrow as pa
from pyspark.sql import functions as F

from ticklake.llm import files


def sizes(docs):
    measured = files.in_arrow(docs, lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes], "n": [b.num_rows]}) for b in batches), "size long, n long")
    return [tuple(row) for row in measured.collect()]


def test_a_task_gets_long_texts_in_small_batches(spark):
    session = spark.newSession()
    docs = session.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("word "), 2000).alias("text"))
    found = sizes(docs)
    assert sum(n for _, n in found) == 3000
    assert max(size for size, _ in found) < 1.1 * files.BATCH_BYTES
    session.conf.set(files.BATCH_SETTING, "1m")
    assert max(size for size, _ in sizes(docs)) < 1.1 * 2**20
