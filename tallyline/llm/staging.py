"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyline.session import new_run_dir


def staged(frame: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``frame`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps read the files, so the loss of an executor never repeats earlier work.
    """
    path = new_run_dir(frame.sparkSession, f"llm/{job}")
    frame.write.option("compression", compression).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
