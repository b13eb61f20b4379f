"""A star schema of the current claims for reporting tools: claim facts with prescriber, drug and place dimensions.

Every load writes a new version of the four tables below its own folder and
announces it last, so readers get one whole version.  A member of a dimension
keeps the key of its first load for good; its other columns follow the claims.
Facts without a known place refer to the member of the place dimension whose
``place_id`` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions import columns as C
from rxlens.operators.ranking import join_null_safe, number_rows
from rxlens.plans import presets
from rxlens.plans.publish import LATEST_VERSIONS_SQL, Staging, latest_versions
from rxlens.sources.files import path_exists

DIMENSIONS = {"prescriber": "presc_id", "drug": "drug_name", "place": "place_id"}
NAMES = ["npi", "drug_name", "nppes_provider_city", "nppes_provider_state"]


def place_names(places: DataFrame) -> DataFrame:
    """(presc_state, presc_city, place_id): for every upper-cased name in a state, the largest place that bears it."""
    names = F.explode(F.array_distinct(F.array(F.upper("city"), F.upper("city_ascii")))).alias("presc_city")
    order = F.struct(F.col("population").isNull().alias("unknown"), (-F.col("population")).alias("size"), "place_id")
    named = places.select(F.col("state_id").alias("presc_state"), names, order.alias("place"))
    return named.groupBy("presc_state", "presc_city").agg(F.min("place")["place_id"].alias("place_id"))


def newest_version(spark: SparkSession, root: str) -> int:
    """The number of the newest whole version, 0 if there is none."""
    if not path_exists(spark, f"{root}/loads"):
        return 0
    return spark.read.schema("facts long, version int").parquet(f"{root}/loads").agg(F.max("version")).first()[0] or 0


def read_table(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The ``prescriber``, ``drug``, ``place`` or ``claim`` table of a version, by default the newest."""
    return spark.read.parquet(f"{root}/tables/{version or newest_version(spark, root)}/{name}")


def extend_dimension(members: DataFrame, before: DataFrame | None, name: str) -> DataFrame:
    """The dimension with new members added under new keys; known ones keep theirs and take the new values."""
    natural, key = DIMENSIONS[name], f"{name}_key"
    others = [c for c in members.columns if c != natural]
    if before is None:
        return number_rows(members, [], [natural], key).select(key, natural, *others)
    old = before.select(key, natural, F.struct(*others).alias("old"))
    now = members.select(natural, F.struct(*others).alias("now"))
    known = join_null_safe(old, now, [natural], "left").select(key, natural, F.coalesce("now", "old").alias("values"))
    used = before.agg(F.max(key)).first()[0] or 0
    added = number_rows(join_null_safe(members, before.select(natural), [natural], "left_anti"), [], [natural], key)
    return known.select(key, natural, "values.*").unionByName(added.withColumn(key, F.col(key) + used).select(key, natural, *others))


def load_warehouse(spark: SparkSession, places: DataFrame, raw: DataFrame, root: str) -> int:
    """Load the current versions of the landed claims as the next version of the warehouse, and return its number."""
    last = newest_version(spark, root)
    version = last + 1
    named = raw.withColumns({c: C.normalized_key(c) for c in NAMES})
    with Staging(spark) as staging:
        parsed = presets.parse_claim_rows(latest_versions(named), keep=["data_year", "received_at", "generic_name"])
        located = parsed.join(place_names(places), ["presc_state", "presc_city"], "left")
        claims = presets.fill_claim_counts(staging.stored(located, "claims"))

        latest = F.max(F.struct("received_at", "presc_full_name", "presc_description", "presc_state", "presc_city")).alias("seen")
        unknown = spark.range(1).select(F.lit(None).cast("long").alias("place_id"))
        members = {
            "prescriber": claims.groupBy("presc_id").agg(latest).select("presc_id", "seen.*").drop("received_at"),
            "drug": claims.groupBy("drug_name").agg(F.max("generic_name").alias("generic_name")),
            "place": places.select("place_id", "city", "state_id", "county_name", "population").unionByName(unknown, allowMissingColumns=True),
        }
        facts = claims.select("presc_id", "drug_name", "place_id", "data_year", "tx_count", "total_day_supply", "total_drug_cost")
        for name, natural in DIMENSIONS.items():
            before = read_table(spark, root, name, last) if last else None
            extend_dimension(members[name], before, name).write.mode("overwrite").parquet(f"{root}/tables/{version}/{name}")
            keys = read_table(spark, root, name, version).select(f"{name}_key", natural)
            facts = join_null_safe(facts, keys, [natural], "left").drop(natural)
        facts.write.mode("overwrite").parquet(f"{root}/tables/{version}/claim")

    stored = read_table(spark, root, "claim", version)
    for name in DIMENSIONS:
        lost = stored.join(read_table(spark, root, name, version), f"{name}_key", "left_anti").count()
        if lost:
            raise ValueError(f"{lost} claims have no {name}")
    stored.agg(F.count("*").alias("facts")).write.mode("overwrite").parquet(f"{root}/loads/version={version}")
    return version


def read_claims(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """All facts with the names that their keys stand for."""
    version = version or newest_version(spark, root)
    facts = read_table(spark, root, "claim", version)
    for name, natural in DIMENSIONS.items():
        facts = facts.join(read_table(spark, root, name, version).select(f"{name}_key", natural), f"{name}_key")
    return facts.select("presc_id", "drug_name", "data_year", "place_id", "tx_count", "total_day_supply", "total_drug_cost")


_NAMED_CLAIMS_SQL = (
    "(SELECT * REPLACE (" + ", ".join(f"upper(trim({c}, ' ')) AS {c}" for c in NAMES) + ") FROM partd_prescriber_drug)"
)

WAREHOUSE_CLAIMS_SQL = f"""
WITH latest_rows AS ({LATEST_VERSIONS_SQL.replace("FROM partd_prescriber_drug", "FROM " + _NAMED_CLAIMS_SQL)}),
parsed AS ({presets.PARSED_CLAIMS_SQL.replace("SELECT npi", "SELECT data_year, npi", 1).replace("FROM partd_prescriber_drug", "FROM latest_rows")}),
names AS (
  SELECT state_id, upper(city) AS name, population, place_id FROM us_places
  UNION SELECT state_id, upper(city_ascii), population, place_id FROM us_places),
largest AS (
  SELECT * FROM names
  QUALIFY row_number() OVER (PARTITION BY state_id, name ORDER BY population DESC NULLS LAST, place_id) = 1)
SELECT presc_id, drug_name, data_year, place_id,
       coalesce(tx_count, (SELECT CAST(trunc(avg(tx_count)) AS INTEGER) FROM parsed)) AS tx_count, total_day_supply, total_drug_cost
FROM parsed LEFT JOIN largest ON state_id = presc_state AND name = presc_city
"""
