"""Keyed streaming state: how a stream recognises rows that it has had before.

The keys seen so far lie in a RocksDB state store, on the executors' disks, and every
micro-batch saves its changes with the checkpoint. A repeated row is found there, however
far back the first one was, and no micro-batch reads what earlier ones wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves its changes only, not the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def state_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session like ``spark`` for queries with state.

    ``partitions`` is the number of state stores, by default one for each core. A
    checkpoint keeps the number that its query first started with.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", partitions or spark.sparkContext.defaultParallelism)
    return session


def first_seen(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The streamed ``rows`` without those whose ``key`` came before, in any micro-batch."""
    return rows.dropDuplicates(list(key))
