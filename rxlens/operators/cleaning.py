"""Row cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep each distinct row once (null equals null, NaN equals NaN)."""
    return df.dropDuplicates()
