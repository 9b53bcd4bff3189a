"""Input tables and scratch tables of the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwise.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared scratch folder and read it back.

    Cuts the lineage: later steps survive lost executors without repeating
    the work, and columns that depend on the task that made them stay fixed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def numbered_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add column ``name``: rows of each group numbered from 0 without gaps, in any order.

    Numbers rows inside (task, group) and adds the rows of earlier tasks, so a
    group of any size is shared by many tasks.
    """
    rows = stored(df.withColumn("_task", F.spark_partition_id()), "numbered")
    by_task = rows.groupBy("_task", group).count()
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("_task", group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy("_task", group).orderBy(F.lit(0))) - 1
    return (rows.withColumn("_nth", inside).join(firsts, ["_task", group])
            .withColumn(name, F.col("_first") + F.col("_nth")).select(*df.columns, name))
