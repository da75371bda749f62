"""Consumer-group positions against the topic: lag, rewinds and resume points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.plans.ordered import count_at_or_above, previous_row

# Offsets are counted in blocks of this many positions when measuring lag.
OFFSET_BLOCK = 1 << 16
DAY_US = 86_400 * 1_000_000


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, partition), the offset of the latest commit: greatest commit time, ties
    broken by the greater offset. A later rewind wins over an earlier higher commit."""
    return commits.groupBy("group_id", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset")
    )


def consumer_lag(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed position, end of partition and records not yet consumed, per group and
    partition.

    ``positions`` holds distinct (topic, partition, offset) positions. Records and
    committed positions are counted in one ordered sweep, however many groups there are.
    """
    latest = latest_commits(commits)
    ends = positions.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    lag = count_at_or_above(positions, latest, ["partition"], "offset", "committed_offset", OFFSET_BLOCK, name="lag")
    return lag.join(ends, "partition", "left").select(
        "group_id", "partition", "committed_offset", "end_offset", "lag"
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that move a group's position in a partition backwards.

    Identical commit rows count once. The previous commit is found block-wise by day of
    commit, so a group committing millions of times in one partition is not one task.
    """
    distinct = commits.select("group_id", "partition", "committed_at", "committed_offset").distinct()
    block = F.floor(F.unix_micros("committed_at") / DAY_US)
    with_prev = previous_row(
        distinct, ["group_id", "partition"], ["committed_at", "committed_offset"], block, ["committed_offset"], prefix="previous_"
    )
    return with_prev.where(F.col("committed_offset") < F.col("previous_committed_offset")).select(
        "group_id",
        "partition",
        "committed_at",
        "committed_offset",
        F.col("previous_committed_offset").alias("previous_offset"),
    )


def resume_points(commits: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes in each partition it has committed in."""
    mine = commits.where(F.col("group_id") == F.lit(group))
    return latest_commits(mine).select("partition", F.col("committed_offset").alias("resume_offset"))


def records_from(records: DataFrame, resume: DataFrame) -> DataFrame:
    """Records at or above their partition's resume point; partitions without one start at
    their first offset."""
    joined = records.join(resume, "partition", "left")
    return joined.where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))).drop(
        "resume_offset"
    )
