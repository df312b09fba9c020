"""Record-level steps: observing a stage without changing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_stage(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics to a stage; rows pass unchanged.  The metrics are filled in when
    an action runs the plan, at no extra pass over the data (default: the row count)."""
    obs = Observation(name)
    return df.observe(obs, *(metrics or (F.count(F.lit(1)).alias("records"),))), obs
