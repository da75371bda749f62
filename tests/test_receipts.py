"""Archive gaps and repair against the receipts. The small cases are made up."""
from ticklake.operators import receipts


def test_gaps_end_only_at_archived_ticks(spark):
    ticks = spark.createDataFrame([("t", p, o) for p, o in [(0, 1), (0, 5), (0, 70_000), (0, 70_002), (0, 200_000), (1, 3), (2, 4)]], "topic string, partition int, offset long")
    written = spark.createDataFrame([(0, 70_000), (0, 70_000), (0, 6), (2, 4), (None, 1), (0, None)], "partition int, offset long")
    got = sorted(tuple(r) for r in receipts.gaps(ticks, written).select("partition", "first_offset", "last_offset", "records").collect())
    assert got == [(0, 1, 5, 2), (0, 70_002, 200_000, 2), (1, 3, 3, 1)]
