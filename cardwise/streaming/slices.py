"""A store of current rows cut by time, so the newest rows are found without the old ones.

Every row lies in the slice of its own time. When a key moves to another time, its old
slice gets a mark that the key has left, so each slice tells by itself which rows are
current. Slices hold one folder per micro-batch, which a repeated batch writes anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.operators.store import latest_by_key, newest
from cardwise.streaming.io import sub


class SlicedStore:
    """Rows with one key column and one time column; ``schema`` has the columns that are kept."""

    def __init__(self, path: str, key: str, time: str, schema: T.StructType, slice_seconds: int = 3600):
        self.path, self.key, self.time, self.schema, self.slice_seconds = path, key, time, schema, slice_seconds

    def slice_of(self, time: str | Column) -> Column:
        return F.floor(F.unix_seconds(time) / self.slice_seconds)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Add the changed rows; ``slices`` lists all slices that the key has ever been in, the present one included."""
        each = changed.withColumn("slice", F.explode("slices"))
        rows = each.select(*self.schema.names, (F.col("slice") == self.slice_of(self.time)).alias("current"), "slice", F.lit(int(batch_id)).cast("long").alias("batch_id"))
        (rows.repartition("slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice", "batch_id").parquet(self.path))

    def slices(self, spark: SparkSession) -> list[int]:
        """Numbers of all slices, newest first, from the folder names."""
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("slice=")), reverse=True)

    def read(self, spark: SparkSession, slices: Sequence[int]) -> DataFrame:
        """Current rows of some slices; no other files are listed or read."""
        if not slices:
            return spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, *(T.StructField(n, t) for n, t in (("current", T.BooleanType()), ("slice", T.LongType()), ("batch_id", T.LongType())))])
        log = spark.read.schema(stored).option("basePath", self.path).parquet(*(sub(self.path, f"slice={s}") for s in slices))
        return latest_by_key(log, [self.key, "slice"], ["batch_id"]).where("current").select(*self.schema.names)

    def newest(self, spark: SparkSession, limit: int) -> DataFrame:
        """The ``limit`` newest current rows, ties by the greater key: from the newest slice on, twice as many each time until they are there."""
        slices, n = self.slices(spark), 1
        while n < len(slices) and self.read(spark, slices[:n]).count() < limit:
            n *= 2
        return newest(self.read(spark, slices[:n]), [F.col(self.time).desc(), F.col(self.key).desc()], limit, position_col=None)
