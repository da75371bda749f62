"""Lookups in a clustered archive return the right rows and read few of its files."""

from pyspark.sql import functions as F

from ticklake.operators import archive as arc

FILES = 40


def rows_read(found) -> int:
    """Run a lookup and return how many rows its scan took from the files."""
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def ticks(spark, n=40_000):
    # A third of all rows belongs to one ticker; ids are spread over all tickers.
    ticker = F.when(F.col("id") % 3 == 0, F.lit("BUSY")).otherwise(F.format_string("T%03d", F.pmod(F.xxhash64("id"), F.lit(200))))
    rows = spark.range(n).select((F.col("id") * 4096).alias("id"), ticker.alias("ticker"))
    return rows.selectExpr("id", "ticker", "1.5D AS price", "id AS volume", "timestamp_seconds(id) AS created_at")


def test_lookups_read_few_files(spark, scratch):
    archive = ticks(spark)
    clustered = arc.write_clustered(archive, scratch + "/archive", file_rows=40_000 // FILES)
    assert clustered.select(F.input_file_name()).distinct().count() == FILES
    wanted = [i * 4096 for i in (5, 77, 1234, 9999, 20_001, 31_415, 39_999)] + [3, 4097, -1]
    found = arc.lookup_by_ids(clustered, wanted)
    assert sorted(r.id for r in found.collect()) == wanted[:7]
    assert rows_read(arc.lookup_by_ids(clustered, wanted)) <= 40_000 * 10 / FILES
    assert rows_read(arc.lookup_by_ids(clustered, [4097])) <= 40_000 * 2 / FILES
    assert rows_read(arc.lookup_by_ticker(clustered, "T007")) <= 40_000 * 3 / FILES
    assert arc.lookup_by_ticker(clustered, "BUSY").count() == archive.where("ticker = 'BUSY'").count()


def test_long_and_short_lists_find_the_same(spark, scratch):
    odd = [(1, "A"), (1, "A"), (2, None), (None, "B"), (300, "C")]
    archive = spark.createDataFrame(odd, "id long, ticker string").selectExpr("*", "1D AS price", "1L AS volume", "timestamp_seconds(0) AS created_at")
    clustered = arc.write_clustered(archive, scratch + "/archive")
    assert clustered.count() == 5
    short, long = [1, 2, 2], [1, 2, *range(1000, 1200)]
    for ids in (short, long):
        assert sorted(r.id for r in arc.lookup_by_ids(clustered, ids).collect()) == [1, 1, 2]
    assert arc.lookup_by_ids(clustered, []).count() == 0
    assert arc.write_clustered(archive.where("false"), scratch + "/empty").count() == 0
