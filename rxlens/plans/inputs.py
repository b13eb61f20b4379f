"""Loading the job's inputs from a data folder.

A data folder holds one entry per table, ``<name>.parquet`` (a file or a
folder of files).  Claims are read through the landing-folder reader under the
fixed text schema, so the reports see exactly what an ingest of landed files
would give them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlens.plans import presets
from rxlens.sources.files import scan_folder, table_path
from rxlens.sources.schemas import CLAIMS_EXTRACT_SCHEMA, DRUG_MIX_SCHEMA, PLACES_SCHEMA, RAW_CLAIMS_SCHEMA

PLACES = "us_places"
CLAIMS = "partd_prescriber_drug"
EXTRACT = "claims_extract"
DRUG_MIX = "partd_drug_mix"


def raw_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places table with its embedded schema, conformed by column name."""
    return scan_folder(spark, table_path(data_dir, PLACES), PLACES_SCHEMA)


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed claim rows: every column text as landed, plus ``received_at``."""
    return scan_folder(spark, table_path(data_dir, CLAIMS), RAW_CLAIMS_SCHEMA)


def claims_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed extract staged by an earlier version of the job."""
    return scan_folder(spark, table_path(data_dir, EXTRACT), CLAIMS_EXTRACT_SCHEMA)


def drug_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claim totals per prescriber and drug, with the prescriber's registered specialty."""
    return scan_folder(spark, table_path(data_dir, DRUG_MIX), DRUG_MIX_SCHEMA)


def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return presets.clean_cities(raw_places(spark, data_dir))


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return presets.clean_claims(raw_claims(spark, data_dir))
