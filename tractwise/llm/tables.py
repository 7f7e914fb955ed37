"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tractwise.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result that later steps read more than once, and read it back.

    The files lie in shared storage, so a lost executor costs no earlier step.
    The folder is new for each call and goes when the Spark application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
