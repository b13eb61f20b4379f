"""The job's two clean tables and its two reports.

``clean_cities`` and ``clean_claims`` turn the landed places and claim rows
into typed tables; ``city_report`` and ``prescriber_report`` are built on top
of them.  Each function only declares a plan; Catalyst prunes the columns each
report needs down to the Parquet scan.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (``us_places``, ``partd_prescriber_drug``); the tests run them on an
independent engine and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions import columns as C
from rxlens.operators.aggregation import join_inner
from rxlens.operators.ranking import top_k_per_group
from rxlens.sources.schemas import CITY_REPORT_COLUMNS, PRESCRIBER_REPORT_COLUMNS


def clean_cities(places: DataFrame) -> DataFrame:
    """Six place columns; city, state name and county name upper-cased.

    The county lands in ``country_name``, the name the published reports use.
    Repeated (state, city) pairs are kept.
    """
    return places.select(
        C.upper_case("city").alias("city"),
        F.col("state_id"),
        C.upper_case("state_name").alias("state_name"),
        C.upper_case("county_name").alias("country_name"),
        F.col("population").cast(T.IntegerType()).alias("population"),
        F.col("zips"),
    )


def parse_claim_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed claim rows with both required keys present, before imputation; ``keep`` names raw columns to add as they are."""
    return raw.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull()).select(
        F.col("npi").alias("presc_id"),
        F.col("nppes_provider_city").alias("presc_city"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("specialty_description").alias("presc_description"),
        F.col("drug_name"),
        C.parse_int("total_claim_count").alias("tx_count"),
        C.parse_int("total_day_supply").alias("total_day_supply"),
        C.parse_decimal("total_drug_cost").alias("total_drug_cost"),
        C.parse_experience("years_of_exp").alias("years_of_exp"),
        F.lit("USA").alias("country_name"),
        C.full_name("nppes_provider_first_name", "nppes_provider_last_org_name").alias("presc_full_name"),
        *keep,
    )


def whole_part(mean: Column) -> Column:
    """A mean claim count cut to a whole number, towards zero."""
    return F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean)).cast(T.IntegerType())


def claim_count_fill(parsed: DataFrame) -> DataFrame:
    """One row: the mean parsed claim count, its truncation, and the row tallies."""
    return parsed.agg(
        F.avg("tx_count").alias("mean_tx_count"),
        F.count("tx_count").alias("parsed_rows"),
        F.count_if(F.col("tx_count").isNull()).alias("missing_rows"),
    ).select(
        "mean_tx_count",
        whole_part(F.col("mean_tx_count")).alias("fill_value"),
        F.col("parsed_rows").cast(T.LongType()),
        F.col("missing_rows").cast(T.LongType()),
    )


def clean_claims(raw: DataFrame, fill_missing_counts: bool = True) -> DataFrame:
    """Typed claim rows: renamed, parsed, names joined, incomplete rows dropped.

    A missing claim count is filled with the truncated mean of the parsed
    counts of the kept rows, repeats included.  The mean is a scalar subquery,
    evaluated once by Spark and never brought to Python.
    """
    parsed = parse_claim_rows(raw)
    return fill_claim_counts(parsed) if fill_missing_counts else parsed


def fill_claim_counts(parsed: DataFrame) -> DataFrame:
    """Fill missing claim counts of parsed rows with their truncated mean (a scalar subquery)."""
    fill = claim_count_fill(parsed).select("fill_value").scalar()
    return parsed.withColumn("tx_count", F.coalesce(F.col("tx_count"), fill))


# Relative standard deviation of the HyperLogLog++ prescriber counts: 2% keeps
# 95% of estimates within 5% (2.5 sigma) with 4 KiB of registers per city.
APPROX_DISTINCT_RSD = 0.02


def _claims_by_city(claims: DataFrame, normalize_keys: bool, approx: bool) -> DataFrame:
    state = C.normalized_key("presc_state") if normalize_keys else F.col("presc_state")
    city = C.normalized_key("presc_city") if normalize_keys else F.col("presc_city")
    distinct = (
        F.approx_count_distinct("presc_id", rsd=APPROX_DISTINCT_RSD) if approx else F.count_distinct("presc_id")
    )
    return (
        claims.where(state.isNotNull() & city.isNotNull())
        .groupBy(state.alias("__state"), city.alias("__city"))
        .agg(
            distinct.cast(T.LongType()).alias("num_prescriber"),
            F.sum("tx_count").cast(T.LongType()).alias("total_count"),
        )
    )


def city_report(
    cities: DataFrame,
    claims: DataFrame,
    normalize_keys: bool = False,
    include_total: bool = False,
    approx: bool = False,
) -> DataFrame:
    """Per clean place with at least one prescriber: postal codes and distinct prescribers.

    Claims are aggregated per (state, city) before the join, so only one row
    per city crosses to the join.  The match is exact text unless
    ``normalize_keys`` trims and upper-cases both sides; null never matches.
    A place whose key repeats gets one row per place row, each with the full
    count.  ``num_zips`` is -1 for a null list.
    """
    per_city = _claims_by_city(claims, normalize_keys, approx)
    state = C.normalized_key("state_id") if normalize_keys else F.col("state_id")
    city = C.normalized_key("city") if normalize_keys else F.col("city")
    places = cities.select(
        "*",
        state.alias("__pstate"),
        city.alias("__pcity"),
        F.coalesce(C.token_count("zips"), F.lit(-1)).cast(T.IntegerType()).alias("num_zips"),
    )
    joined = join_inner(places, per_city, [("__pstate", "__state"), ("__pcity", "__city")])
    cols = CITY_REPORT_COLUMNS + (["total_count"] if include_total else [])
    return joined.select(*cols)


def prescriber_report(
    claims: DataFrame,
    k: int = 5,
    min_experience: int = 20,
    max_experience: int = 50,
    descending: bool = False,
    method: str = "dense",
    within: Sequence[str] = (),
) -> DataFrame:
    """Per state, the claim rows holding the ``k`` lowest (or highest) claim counts.

    Columns named in ``within`` come first and give every combination of their
    values a report of its own.

    Only prescribers with ``min_experience`` to ``max_experience`` years are
    ranked.  Ties share a rank, so a state may return many more than ``k`` rows;
    a null state is a group of its own and null counts rank first ascending.
    """
    eligible = claims.where(F.col("years_of_exp").between(min_experience, max_experience))
    ranked = top_k_per_group(eligible, [*within, "presc_state"], "tx_count", k, method=method, descending=descending)
    return ranked.select(*within, *PRESCRIBER_REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in SQL, over the raw tables.

INT_PATTERN_SQL = "'^ *([+-]?[0-9]+)([.][0-9]*)? *$'"
BARE_FRACTION_SQL = "'^ *[+-]?[.][0-9]+ *$'"

CLEAN_CITIES_SQL = """
SELECT upper(city) AS city, state_id, upper(state_name) AS state_name,
       upper(county_name) AS country_name, population, zips
FROM us_places
"""

# Parsed claim rows (before the fill), as a CTE body.
PARSED_CLAIMS_SQL = f"""
SELECT npi AS presc_id, nppes_provider_city AS presc_city, nppes_provider_state AS presc_state,
       specialty_description AS presc_description, drug_name,
       CASE WHEN regexp_matches(total_claim_count, {BARE_FRACTION_SQL}) THEN 0
            ELSE TRY_CAST(regexp_extract(total_claim_count, {INT_PATTERN_SQL}, 1) AS INTEGER) END AS tx_count,
       CASE WHEN regexp_matches(total_day_supply, {BARE_FRACTION_SQL}) THEN 0
            ELSE TRY_CAST(regexp_extract(total_day_supply, {INT_PATTERN_SQL}, 1) AS INTEGER) END AS total_day_supply,
       CASE WHEN regexp_matches(total_drug_cost, '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$')
                 THEN TRY_CAST(trim(total_drug_cost) AS DOUBLE)
            WHEN regexp_matches(total_drug_cost, '^ *[Nn][Aa][Nn] *$') THEN CAST('NaN' AS DOUBLE)
       END AS total_drug_cost,
       CASE WHEN regexp_matches(regexp_replace(years_of_exp, '^=', ''), {BARE_FRACTION_SQL}) THEN 0
            ELSE TRY_CAST(regexp_extract(regexp_replace(years_of_exp, '^=', ''), {INT_PATTERN_SQL}, 1) AS INTEGER)
       END AS years_of_exp,
       'USA' AS country_name,
       concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) AS presc_full_name
FROM partd_prescriber_drug
WHERE npi IS NOT NULL AND drug_name IS NOT NULL
"""

# The clean tables as a WITH prefix; queries append their own SELECT.
CLEAN_TABLES_SQL = f"""
WITH clean_cities AS ({CLEAN_CITIES_SQL}),
parsed AS ({PARSED_CLAIMS_SQL}),
filler AS (
    SELECT CAST(trunc(avg(tx_count)) AS INTEGER) AS fill_value FROM parsed
),
clean_claims AS (
    SELECT presc_id, presc_city, presc_state, presc_description, drug_name,
           coalesce(tx_count, fill_value) AS tx_count, total_day_supply, total_drug_cost,
           years_of_exp, country_name, presc_full_name
    FROM parsed CROSS JOIN filler
)
"""

CLEAN_CLAIMS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_claims"

CITY_REPORT_SQL = CLEAN_TABLES_SQL + """
SELECT city, state_name, country_name, population,
       CAST(coalesce(length(zips) - length(replace(zips, ' ', '')) + 1, -1) AS INTEGER) AS num_zips,
       num_prescriber
FROM clean_cities
JOIN (SELECT presc_state, presc_city, count(DISTINCT presc_id) AS num_prescriber
      FROM clean_claims GROUP BY presc_state, presc_city) AS per_city
  ON state_id = presc_state AND city = presc_city
"""

PRESCRIBER_REPORT_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM (
    SELECT presc_id, presc_full_name, presc_state, tx_count, years_of_exp, total_day_supply,
           country_name,
           CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY tx_count ASC NULLS FIRST) AS INTEGER) AS rn
    FROM clean_claims
    WHERE years_of_exp BETWEEN 20 AND 50) AS ranked
WHERE rn <= 5
"""

PRESCRIBER_REPORT_HIGHEST_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM (
    SELECT presc_id, presc_full_name, presc_state, tx_count, years_of_exp, total_day_supply,
           country_name,
           CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY tx_count DESC NULLS LAST) AS INTEGER) AS rn
    FROM clean_claims
    WHERE years_of_exp BETWEEN 20 AND 50) AS ranked
WHERE rn <= 5
"""

CITY_REPORT_WITH_TOTALS_SQL = CLEAN_TABLES_SQL + """
SELECT city, state_name, country_name, population,
       CAST(coalesce(length(zips) - length(replace(zips, ' ', '')) + 1, -1) AS INTEGER) AS num_zips,
       num_prescriber, total_count
FROM clean_cities
JOIN (SELECT presc_state, presc_city, count(DISTINCT presc_id) AS num_prescriber,
             CAST(sum(tx_count) AS BIGINT) AS total_count
      FROM clean_claims GROUP BY presc_state, presc_city) AS per_city
  ON state_id = presc_state AND city = presc_city
"""

CITY_REPORT_NORMALIZED_SQL = CLEAN_TABLES_SQL + """
SELECT city, state_name, country_name, population,
       CAST(coalesce(length(zips) - length(replace(zips, ' ', '')) + 1, -1) AS INTEGER) AS num_zips,
       num_prescriber
FROM clean_cities
JOIN (SELECT upper(trim(presc_state, ' ')) AS s, upper(trim(presc_city, ' ')) AS c,
             count(DISTINCT presc_id) AS num_prescriber
      FROM clean_claims GROUP BY 1, 2) AS per_city
  ON upper(trim(state_id, ' ')) = s AND upper(trim(city, ' ')) = c
"""
