"""Functions that query text can call by name."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_functions(spark: SparkSession) -> None:
    """Make the session know ``token_count(text)``: pieces of a single-space split, empty ones counted; null stays null.

    The body is SQL, so Spark puts it into the calling plan and no row goes through Python.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION token_count(value STRING) RETURNS INT "
        "RETURN length(value) - length(replace(value, ' ', '')) + 1"
    )
