"""Ingest of landing folders, with the row count observed during the read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.plans import presets
from rxlens.sources.files import scan_folder, scan_layouts
from rxlens.sources.schemas import CLEAN_CLAIMS_SCHEMA, RAW_CLAIMS_SCHEMA


def ingest_folder(
    spark: SparkSession, folder: str, schema: T.StructType | None = None
) -> tuple[DataFrame, Observation]:
    """Read every data file of ``folder`` and attach a row-count observation.

    The count is taken by the first action on the returned DataFrame, without a
    separate pass; read it afterwards with ``observation.get["row_count"]``.
    Marker files are skipped, and an empty folder or unknown format raises
    ``ValueError``.
    """
    obs = Observation(f"ingest:{folder}")
    df = scan_folder(spark, folder, schema).observe(obs, F.count(F.lit(1)).alias("row_count"))
    return df, obs


def store_ingest(spark: SparkSession, folder: str, target: str, schema: T.StructType | None = None) -> DataFrame:
    """Ingest ``folder`` into ``target/rows`` and record the number of rows in ``target/row_count``."""
    df, counted = ingest_folder(spark, folder, schema)
    df.write.parquet(f"{target}/rows")
    spark.createDataFrame([(folder, counted.get["row_count"])], "folder string, row_count long").write.parquet(f"{target}/row_count")
    return spark.read.schema(df.schema).parquet(f"{target}/rows")


def ingest_mixed_claims(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Raw claim files and staged clean ones of a folder as one clean table, ``origin`` telling them apart.

    Missing claim counts get the truncated mean over both.  The rows of each
    origin are counted in ``target/row_count``.
    """
    found = scan_layouts(spark, folder, {"raw": RAW_CLAIMS_SCHEMA, "staged": CLEAN_CLAIMS_SCHEMA})
    parts = []
    if "raw" in found:
        parts.append(presets.parse_claim_rows(found["raw"]).withColumn("origin", F.lit("raw")))
    if "staged" in found:
        parts.append(found["staged"].withColumn("origin", F.lit("staged")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rows.write.parquet(f"{target}/parsed")
    parsed = spark.read.schema(rows.schema).parquet(f"{target}/parsed")
    parsed.groupBy("origin").agg(F.count("*").alias("row_count")).write.parquet(f"{target}/row_count")
    return presets.fill_claim_counts(parsed)
