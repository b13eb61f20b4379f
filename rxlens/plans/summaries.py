"""Summary reports over the clean claims: per state, specialty, prescriber, drug.

All of them are grouped aggregates with a map-side combine; the ranked ones
rank the (small) aggregated table, where a window per state holds at most one
row per drug or prescriber of that state.  Money totals are summed as exact
decimals, so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions import columns as C
from rxlens.plans.presets import CLEAN_TABLES_SQL

_L = T.LongType()


def _ratio(num: str, den: str):
    return F.when(F.col(den).isNull() | (F.col(den) == 0), F.lit(None)).otherwise(
        F.col(num).cast(T.DoubleType()) / F.col(den).cast(T.DoubleType())
    )


def state_cost_summary(claims: DataFrame) -> DataFrame:
    """Per state text: prescribers, claim rows, claims, days of supply, cost, cost per claim."""
    return (
        claims.groupBy("presc_state")
        .agg(
            F.count_distinct("presc_id").cast(_L).alias("prescribers"),
            F.count(F.lit(1)).cast(_L).alias("claim_rows"),
            F.sum("tx_count").cast(_L).alias("total_claims"),
            F.sum("total_day_supply").cast(_L).alias("total_day_supply"),
            C.exact_money_sum("total_drug_cost").alias("total_cost"),
        )
        .withColumn("cost_per_claim", _ratio("total_cost", "total_claims"))
    )


def specialty_cost_summary(claims: DataFrame) -> DataFrame:
    """Per specialty text: prescribers, claims, cost and cost per claim."""
    return (
        claims.groupBy("presc_description")
        .agg(
            F.count_distinct("presc_id").cast(_L).alias("prescribers"),
            F.sum("tx_count").cast(_L).alias("total_claims"),
            C.exact_money_sum("total_drug_cost").alias("total_cost"),
        )
        .withColumn("cost_per_claim", _ratio("total_cost", "total_claims"))
    )


def prescriber_profile(claims: DataFrame) -> DataFrame:
    """One row per prescriber number: smallest name, states, drugs, rows, claims, cost."""
    return claims.groupBy("presc_id").agg(
        F.min("presc_full_name").alias("presc_full_name"),
        F.count_distinct("presc_state").cast(_L).alias("states"),
        F.count_distinct("drug_name").cast(_L).alias("drugs"),
        F.count(F.lit(1)).cast(_L).alias("claim_rows"),
        F.sum("tx_count").cast(_L).alias("total_claims"),
        C.exact_money_sum("total_drug_cost").alias("total_cost"),
    )


def drug_prescriber_reach(claims: DataFrame) -> DataFrame:
    """Per drug text: prescribers, states, claim rows and claims."""
    return claims.groupBy("drug_name").agg(
        F.count_distinct("presc_id").cast(_L).alias("prescribers"),
        F.count_distinct("presc_state").cast(_L).alias("states"),
        F.count(F.lit(1)).cast(_L).alias("claim_rows"),
        F.sum("tx_count").cast(_L).alias("total_claims"),
    )


def experience_band_summary(claims: DataFrame) -> DataFrame:
    """Claim rows, prescribers and claims per ten-year experience band (null its own band)."""
    band = (F.floor(F.col("years_of_exp") / 10) * 10).cast(T.IntegerType())
    return claims.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).cast(_L).alias("claim_rows"),
        F.count_distinct("presc_id").cast(_L).alias("prescribers"),
        F.sum("tx_count").cast(_L).alias("total_claims"),
    )


def state_claim_totals(claims: DataFrame) -> DataFrame:
    """Total claims per state text, ordered by total then state, nulls first."""
    return (
        claims.groupBy("presc_state")
        .agg(F.sum("tx_count").cast(_L).alias("total_tx_count"))
        .orderBy(F.col("total_tx_count").asc_nulls_first(), F.col("presc_state").asc_nulls_first())
    )


def _rank_groups(df: DataFrame, value: str, k: int, descending: bool, method: str) -> DataFrame:
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    w = Window.partitionBy("presc_state").orderBy(order)
    fn = F.dense_rank() if method == "dense" else F.rank()
    return df.withColumn("rn", fn.over(w).cast(T.IntegerType())).where(F.col("rn") <= k)


def top_drugs_by_state(claims: DataFrame, k: int = 10) -> DataFrame:
    """Per state, drugs of the ``k`` highest claim totals (dense rank, ties kept)."""
    totals = claims.groupBy("presc_state", "drug_name").agg(F.sum("tx_count").cast(_L).alias("total_claims"))
    return _rank_groups(totals, "total_claims", k, descending=True, method="dense")


def top_cost_prescribers_by_state(claims: DataFrame, k: int = 10) -> DataFrame:
    """Per state, prescribers of the ``k`` highest drug cost totals (rank with gaps)."""
    totals = claims.groupBy("presc_state", "presc_id").agg(C.exact_money_sum("total_drug_cost").alias("total_cost"))
    return _rank_groups(totals, "total_cost", k, descending=True, method="rank")


def prescriber_report_per_prescriber(
    claims: DataFrame, k: int = 5, min_experience: int = 20, max_experience: int = 50
) -> DataFrame:
    """Per state, prescribers with the ``k`` lowest total claims, each counted once."""
    totals = (
        claims.where(F.col("years_of_exp").between(min_experience, max_experience))
        .groupBy("presc_state", "presc_id")
        .agg(F.sum("tx_count").cast(_L).alias("total_tx_count"))
    )
    return _rank_groups(totals, "total_tx_count", k, descending=False, method="dense")


def extract_state_compare(extract: DataFrame, claims: DataFrame) -> DataFrame:
    """Per state, claims of the staged extract against the current clean claims."""
    old = extract.groupBy("presc_state").agg(F.sum("tx_count").cast(_L).alias("extract_claims"))
    new = claims.groupBy("presc_state").agg(F.sum("tx_count").cast(_L).alias("current_claims"))
    joined = old.join(new, old["presc_state"].eqNullSafe(new["presc_state"]), "full_outer")
    return joined.select(
        F.coalesce(old["presc_state"], new["presc_state"]).alias("presc_state"),
        "extract_claims",
        "current_claims",
        (F.col("current_claims") - F.col("extract_claims")).alias("difference"),
    )


def city_prescriber_density(city_report: DataFrame) -> DataFrame:
    """Prescribers per 10,000 residents for each row of the city report."""
    return city_report.select(
        "city",
        "state_name",
        "country_name",
        "population",
        "num_prescriber",
        F.when(F.col("population").isNull() | (F.col("population") == 0), F.lit(None))
        .otherwise(F.col("num_prescriber") * 10000.0 / F.col("population"))
        .alias("prescribers_per_10k"),
    )


def county_prescriber_counts(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct prescribers per county, through the place each claim city matches.

    Claims are first reduced to distinct (state, city, prescriber) triples, so
    a prescriber's many claim rows cross the join once per city.
    """
    triples = claims.where(F.col("presc_state").isNotNull() & F.col("presc_city").isNotNull()).select(
        "presc_state", "presc_city", "presc_id"
    ).distinct()
    joined = cities.join(
        triples,
        (cities["state_id"] == triples["presc_state"]) & (cities["city"] == triples["presc_city"]),
        "inner",
    )
    return joined.groupBy("state_id", "state_name", "country_name").agg(
        F.count_distinct("presc_id").cast(_L).alias("prescribers")
    )


def unmatched_claim_cities(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim (state, city) groups that no place matches exactly; null keys never match."""
    groups = claims.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).cast(_L).alias("claim_rows"),
        F.count_distinct("presc_id").cast(_L).alias("prescribers"),
    )
    keys = cities.select("state_id", "city")
    return groups.join(
        keys,
        (groups["presc_state"] == keys["state_id"]) & (groups["presc_city"] == keys["city"]),
        "left_anti",
    )


def city_name_variants(claims: DataFrame) -> DataFrame:
    """City spellings of one state that differ only by case or surrounding spaces."""
    spellings = (
        claims.where(F.col("presc_state").isNotNull() & F.col("presc_city").isNotNull())
        .groupBy(
            C.normalized_key("presc_state").alias("state_key"),
            C.normalized_key("presc_city").alias("city_key"),
            "presc_city",
        )
        .agg(F.count(F.lit(1)).cast(_L).alias("claim_rows"))
    )
    w = Window.partitionBy("state_key", "city_key")
    return spellings.withColumn("__n", F.count(F.lit(1)).over(w)).where(F.col("__n") >= 2).drop("__n")


def place_key_collisions(places: DataFrame) -> DataFrame:
    """Places whose (state, upper-cased name) repeats, with the size of their group.

    The places table is a bounded dimension, so a window per key is cheap.
    """
    keyed = places.select("place_id", "state_id", C.upper_case("city").alias("city_key"), "county_name")
    w = Window.partitionBy("state_id", "city_key")
    return keyed.withColumn("group_size", F.count(F.lit(1)).over(w).cast(_L)).where(F.col("group_size") >= 2)


# ---------------------------------------------------------------------------
# The same results in SQL.

_MONEY_SUM_SQL = (
    "CAST(coalesce(sum(CASE WHEN NOT isnan(total_drug_cost) THEN CAST(total_drug_cost AS DECIMAL(38, 10)) END), 0)"
    " AS DOUBLE)"
)

STATE_COST_SUMMARY_SQL = CLEAN_TABLES_SQL + f"""
SELECT presc_state, prescribers, claim_rows, total_claims, total_day_supply, total_cost,
       CASE WHEN total_claims IS NULL OR total_claims = 0 THEN NULL ELSE total_cost / total_claims END AS cost_per_claim
FROM (SELECT presc_state, count(DISTINCT presc_id) AS prescribers, count(*) AS claim_rows,
             CAST(sum(tx_count) AS BIGINT) AS total_claims, CAST(sum(total_day_supply) AS BIGINT) AS total_day_supply,
             {_MONEY_SUM_SQL} AS total_cost
      FROM clean_claims GROUP BY presc_state) AS t
"""

SPECIALTY_COST_SUMMARY_SQL = CLEAN_TABLES_SQL + f"""
SELECT presc_description, prescribers, total_claims, total_cost,
       CASE WHEN total_claims IS NULL OR total_claims = 0 THEN NULL ELSE total_cost / total_claims END AS cost_per_claim
FROM (SELECT presc_description, count(DISTINCT presc_id) AS prescribers,
             CAST(sum(tx_count) AS BIGINT) AS total_claims, {_MONEY_SUM_SQL} AS total_cost
      FROM clean_claims GROUP BY presc_description) AS t
"""

PRESCRIBER_PROFILE_SQL = CLEAN_TABLES_SQL + f"""
SELECT presc_id, min(presc_full_name COLLATE "C") AS presc_full_name, count(DISTINCT presc_state) AS states,
       count(DISTINCT drug_name) AS drugs, count(*) AS claim_rows, CAST(sum(tx_count) AS BIGINT) AS total_claims,
       {_MONEY_SUM_SQL} AS total_cost
FROM clean_claims GROUP BY presc_id
"""

DRUG_PRESCRIBER_REACH_SQL = CLEAN_TABLES_SQL + """
SELECT drug_name, count(DISTINCT presc_id) AS prescribers, count(DISTINCT presc_state) AS states,
       count(*) AS claim_rows, CAST(sum(tx_count) AS BIGINT) AS total_claims
FROM clean_claims GROUP BY drug_name
"""

EXPERIENCE_BAND_SUMMARY_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(floor(years_of_exp / 10) * 10 AS INTEGER) AS band_start, count(*) AS claim_rows,
       count(DISTINCT presc_id) AS prescribers, CAST(sum(tx_count) AS BIGINT) AS total_claims
FROM clean_claims GROUP BY 1
"""

STATE_CLAIM_TOTALS_SQL = CLEAN_TABLES_SQL + """
SELECT presc_state, CAST(sum(tx_count) AS BIGINT) AS total_tx_count
FROM clean_claims GROUP BY presc_state
ORDER BY total_tx_count ASC NULLS FIRST, presc_state COLLATE "C" ASC NULLS FIRST
"""

TOP_DRUGS_BY_STATE_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM (
  SELECT presc_state, drug_name, total_claims,
         CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY total_claims DESC NULLS LAST) AS INTEGER) AS rn
  FROM (SELECT presc_state, drug_name, CAST(sum(tx_count) AS BIGINT) AS total_claims
        FROM clean_claims GROUP BY presc_state, drug_name) AS t) AS r
WHERE rn <= 10
"""

TOP_COST_PRESCRIBERS_BY_STATE_SQL = CLEAN_TABLES_SQL + f"""
SELECT * FROM (
  SELECT presc_state, presc_id, total_cost,
         CAST(rank() OVER (PARTITION BY presc_state ORDER BY total_cost DESC NULLS LAST) AS INTEGER) AS rn
  FROM (SELECT presc_state, presc_id, {_MONEY_SUM_SQL} AS total_cost
        FROM clean_claims GROUP BY presc_state, presc_id) AS t) AS r
WHERE rn <= 10
"""

PRESCRIBER_REPORT_PER_PRESCRIBER_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM (
  SELECT presc_state, presc_id, total_tx_count,
         CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY total_tx_count ASC NULLS FIRST) AS INTEGER) AS rn
  FROM (SELECT presc_state, presc_id, CAST(sum(tx_count) AS BIGINT) AS total_tx_count
        FROM clean_claims WHERE years_of_exp BETWEEN 20 AND 50 GROUP BY presc_state, presc_id) AS t) AS r
WHERE rn <= 5
"""

EXTRACT_STATE_COMPARE_SQL = CLEAN_TABLES_SQL + """
, old AS (SELECT presc_state, CAST(sum(tx_count) AS BIGINT) AS extract_claims FROM claims_extract GROUP BY presc_state),
new AS (SELECT presc_state, CAST(sum(tx_count) AS BIGINT) AS current_claims FROM clean_claims GROUP BY presc_state)
SELECT coalesce(old.presc_state, new.presc_state) AS presc_state, extract_claims, current_claims,
       current_claims - extract_claims AS difference
FROM old FULL OUTER JOIN new ON old.presc_state IS NOT DISTINCT FROM new.presc_state
"""

CITY_PRESCRIBER_DENSITY_SQL = CLEAN_TABLES_SQL + """
SELECT city, state_name, country_name, population, num_prescriber,
       CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE num_prescriber * 10000.0 / population END
           AS prescribers_per_10k
FROM clean_cities
JOIN (SELECT presc_state, presc_city, count(DISTINCT presc_id) AS num_prescriber
      FROM clean_claims GROUP BY presc_state, presc_city) AS per_city
  ON state_id = presc_state AND city = presc_city
"""

COUNTY_PRESCRIBER_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT p.state_id, p.state_name, p.country_name, count(DISTINCT c.presc_id) AS prescribers
FROM clean_cities p JOIN clean_claims c ON p.state_id = c.presc_state AND p.city = c.presc_city
GROUP BY p.state_id, p.state_name, p.country_name
"""

UNMATCHED_CLAIM_CITIES_SQL = CLEAN_TABLES_SQL + """
SELECT presc_state, presc_city, count(*) AS claim_rows, count(DISTINCT presc_id) AS prescribers
FROM clean_claims c
WHERE NOT EXISTS (SELECT 1 FROM clean_cities p WHERE p.state_id = c.presc_state AND p.city = c.presc_city)
GROUP BY presc_state, presc_city
"""

CITY_NAME_VARIANTS_SQL = CLEAN_TABLES_SQL + """
SELECT state_key, city_key, presc_city, claim_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY state_key, city_key) AS n FROM (
    SELECT upper(trim(presc_state, ' ')) AS state_key, upper(trim(presc_city, ' ')) AS city_key, presc_city,
           count(*) AS claim_rows
    FROM clean_claims WHERE presc_state IS NOT NULL AND presc_city IS NOT NULL
    GROUP BY 1, 2, 3) AS s) AS t
WHERE n >= 2
"""

PLACE_KEY_COLLISIONS_SQL = """
SELECT place_id, state_id, city_key, county_name, group_size FROM (
  SELECT place_id, state_id, upper(city) AS city_key, county_name,
         count(*) OVER (PARTITION BY state_id, upper(city)) AS group_size
  FROM us_places) AS t
WHERE group_size >= 2
"""
