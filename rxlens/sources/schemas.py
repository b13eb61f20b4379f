"""Schemas of the landed inputs and of the clean tables.

The landed claims are text as they arrive; the clean tables are the typed
form that every report reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

# Text columns of one landed prescriber-by-drug claim row, in landing order.
RAW_CLAIM_TEXT_COLUMNS = [
    "npi",
    "nppes_provider_last_org_name",
    "nppes_provider_first_name",
    "nppes_provider_city",
    "nppes_provider_state",
    "specialty_description",
    "description_flag",
    "drug_name",
    "generic_name",
    "bene_count",
    "total_claim_count",
    "total_30_day_fill_count",
    "total_day_supply",
    "total_drug_cost",
    "bene_count_ge65",
    "bene_count_ge65_suppress_flag",
    "total_claim_count_ge65",
    "ge65_suppress_flag",
    "total_drug_cost_ge65",
    "years_of_exp",
    "source_file",
]

RAW_CLAIMS_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in RAW_CLAIM_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("city", _S),
        T.StructField("city_ascii", _S),
        T.StructField("state_id", _S),
        T.StructField("state_name", _S),
        T.StructField("county_fips", _S),
        T.StructField("county_name", _S),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("density", T.DoubleType()),
        T.StructField("zips", _S),
        T.StructField("timezone", _S),
    ]
)

CLEAN_CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city", _S),
        T.StructField("state_id", _S),
        T.StructField("state_name", _S),
        T.StructField("country_name", _S),
        T.StructField("population", T.IntegerType()),
        T.StructField("zips", _S),
    ]
)

CLEAN_CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("presc_id", _S),
        T.StructField("presc_city", _S),
        T.StructField("presc_state", _S),
        T.StructField("presc_description", _S),
        T.StructField("drug_name", _S),
        T.StructField("tx_count", T.IntegerType()),
        T.StructField("total_day_supply", T.IntegerType()),
        T.StructField("total_drug_cost", T.DoubleType()),
        T.StructField("years_of_exp", T.IntegerType()),
        T.StructField("country_name", _S),
        T.StructField("presc_full_name", _S),
    ]
)

# The typed extract staged by an earlier version of the job.
CLAIMS_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("presc_id", T.LongType()),
        T.StructField("presc_last_name", _S),
        T.StructField("presc_first_name", _S),
        T.StructField("presc_city", _S),
        T.StructField("presc_state", _S),
        T.StructField("presc_description", _S),
        T.StructField("drug_name", _S),
        T.StructField("tx_count", T.IntegerType()),
        T.StructField("total_day_supply", T.IntegerType()),
        T.StructField("total_drug_cost", T.DoubleType()),
        T.StructField("years_of_exp", T.IntegerType()),
        T.StructField("country_name", _S),
        T.StructField("presc_full_name", _S),
    ]
)

# Typed claim totals per prescriber and drug, all years together.
DRUG_MIX_SCHEMA = T.StructType(
    [
        T.StructField("presc_id", T.LongType()),
        T.StructField("presc_description", _S),
        T.StructField("drug_name", _S),
        T.StructField("tx_count", T.IntegerType()),
    ]
)

CITY_REPORT_COLUMNS = ["city", "state_name", "country_name", "population", "num_zips", "num_prescriber"]
PRESCRIBER_REPORT_COLUMNS = [
    "presc_id",
    "presc_full_name",
    "presc_state",
    "tx_count",
    "years_of_exp",
    "total_day_supply",
    "country_name",
    "rn",
]
