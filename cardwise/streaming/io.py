"""Stream sources and idempotent sinks.

A topic is read either from Kafka (production) or from a folder of record
files with the Kafka record layout (tests, replays). Sinks are written per
micro-batch into their own ``batch_id=<n>`` partition with dynamic partition
overwrite, so a retried batch replaces exactly what its failed attempt wrote
and a committed batch is never written twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.operators.store import latest_by_key
from cardwise.sources.tables import MESSAGE_SCHEMA

# Input of one micro-batch unless the caller says otherwise.
DEFAULT_BATCH_BYTES = 4 << 30
DEFAULT_BATCH_OFFSETS = 5_000_000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# One store per partition of a stream-stream join instead of four, and no lookup before each write
# only to keep the count of state rows in the progress report.
ROCKSDB_CONF = {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap, with few and plain writes, unless already configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB_PROVIDER)
        except Exception:
            pass
    if spark.conf.get(key, None) == ROCKSDB_PROVIDER:
        for name in ROCKSDB_CONF.keys() - spark.conf.getAll.keys():
            spark.conf.set(name, ROCKSDB_CONF[name])


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _file_source_path(spark: SparkSession, path: str) -> str:
    """A folder is streamed as is; a single record file through a glob on it."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def topic_stream(spark: SparkSession, source: str | dict, schema: T.StructType = MESSAGE_SCHEMA,
                 max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic from the earliest offset.

    ``source`` is a path (folder or file of records with the Kafka layout) or
    a dict of Kafka options (``kafka.bootstrap.servers``, ``subscribe``...).
    Micro-batches are bounded by files or bytes (folders) or offsets (Kafka),
    so a long backlog is worked off in steps.
    """
    if isinstance(source, dict):
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger or DEFAULT_BATCH_OFFSETS))
        for k, v in source.items():
            reader = reader.option(k, v)
        return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
    return reader.parquet(_file_source_path(spark, source))


def topic_records(spark: SparkSession, source: str | dict, schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """All records that a topic holds now, as a batch table."""
    if isinstance(source, dict):
        reader = spark.read.format("kafka")
        for k, v in source.items():
            reader = reader.option(k, v)
        return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.read.schema(schema).parquet(source)


class BatchLog:
    """Rows written per micro-batch into ``<path>/batch_id=<n>``. The columns
    are kept beside them, so a log whose batches were all empty is readable."""

    def __init__(self, path: str):
        self.path = path

    @property
    def schema_path(self) -> str:
        return self.path.rstrip("/") + "_columns"

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not _exists(df.sparkSession, self.schema_path + "/_SUCCESS"):
            df.limit(0).drop("batch_id").coalesce(1).write.mode("overwrite").parquet(self.schema_path)
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def exists(self, spark: SparkSession) -> bool:
        return _exists(spark, self.path)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        if not self.exists(spark):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
        columns = spark.read.parquet(self.schema_path).schema
        return spark.read.schema(T.StructType([*columns.fields, T.StructField("batch_id", T.LongType())])).parquet(self.path)


class KeyedStore(BatchLog):
    """An insert-or-replace store kept as a batch log; its view holds the
    newest row per key by ``order`` (batch id first).

    ``compact`` writes the current view as a snapshot covering every batch up
    to the newest one; later views read the newest snapshot plus the batches
    after it, so reading the store does not grow with its whole history.
    Snapshot rows keep their batch id, so newer batches still replace them.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str]):
        super().__init__(path)
        self.keys = list(keys)
        self.order = list(order)

    @property
    def snapshot_root(self) -> str:
        return self.path.rstrip("/") + "_snapshots"

    def _latest_snapshot(self, spark: SparkSession) -> tuple[int, str] | None:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshot_root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("through=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append((int(name.split("=", 1)[1]), status.getPath().toString()))
        return max(done) if done else None

    def rows(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """Newest snapshot (if any) plus the log batches written after it."""
        snap = self._latest_snapshot(spark)
        log = self.read(spark, schema)
        if snap is None:
            return log
        through, path = snap
        return spark.read.parquet(path).unionByName(log.where(F.col("batch_id") > through))

    def view(self, spark: SparkSession, schema: T.StructType | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """Current row per key; with ``columns`` only these and those of key and order are read."""
        rows = self.rows(spark, schema)
        if columns is not None:
            rows = rows.select(*dict.fromkeys([*self.keys, *self.order, *columns]))
        return latest_by_key(rows, self.keys, self.order)

    def compact(self, spark: SparkSession) -> int | None:
        """Snapshot the current view; returns the batch id it covers."""
        if not self.exists(spark):
            return None
        through = self.read(spark).agg(F.max("batch_id")).collect()[0][0]
        if through is None:
            return None
        snap = self._latest_snapshot(spark)
        if snap is not None and snap[0] >= through:
            return snap[0]
        current = latest_by_key(self.rows(spark).where(F.col("batch_id") <= through), self.keys, self.order)
        current.write.mode("overwrite").parquet(f"{self.snapshot_root}/through={int(through)}")
        return int(through)


class Topic(BatchLog):
    """A published topic: (key, value) records per micro-batch. On a Kafka
    deployment ``kafka_options`` sends the same records to the broker."""

    def __init__(self, path: str, kafka_options: dict | None = None):
        super().__init__(path)
        self.kafka_options = kafka_options

    def publish(self, records: DataFrame, batch_id: int) -> None:
        if self.kafka_options:
            w = records.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka")
            for k, v in self.kafka_options.items():
                w = w.option(k, v)
            w.save()
        self.write(records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")),
                   batch_id)


def sub(root: str, name: str) -> str:
    return os.path.join(root, name)
