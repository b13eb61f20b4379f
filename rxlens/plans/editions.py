"""Editions of the yearly prescriber reports: reissued when claims were restated, with a list of what changed.

An edition holds one report per data year.  It stores only the years whose
report differs from the edition before and names the edition that holds each of
the others, so earlier editions stay readable as they were published.  That
table of years is written last, in one file: an edition without it was stopped
half-way, no reader sees it, and the next issue replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.operators.aggregation import stage_side_table
from rxlens.operators.ranking import join_null_safe
from rxlens.plans import presets
from rxlens.plans.publish import LATEST_VERSIONS_SQL, Staging
from rxlens.sources.files import path_exists

YEARS_SCHEMA = "data_year string, held_by int, edition int"
REPORT_SCHEMA = (
    "data_year string, presc_id string, presc_full_name string, presc_state string, tx_count int, years_of_exp int, "
    "total_day_supply int, country_name string, rn int"
)
COLUMNS = [column.split()[0] for column in REPORT_SCHEMA.split(", ")]


def _parsed(latest: DataFrame) -> DataFrame:
    return presets.parse_claim_rows(latest, keep=["data_year"]).select(*[c for c in COLUMNS if c != "rn"])


def yearly_reports(latest: DataFrame) -> DataFrame:
    """The prescriber report of every data year from current claim versions; missing counts take their year's mean."""
    return _reports(_parsed(latest))


def _reports(parsed: DataFrame) -> DataFrame:
    means = parsed.groupBy("data_year").agg(presets.whole_part(F.avg("tx_count")).alias("fill_value"))
    # One row a year: stored first, as Spark would otherwise not know that it is small and shuffle all claims by year.
    claims = join_null_safe(parsed, stage_side_table(means), ["data_year"]).withColumn("tx_count", F.coalesce("tx_count", "fill_value"))
    return presets.prescriber_report(claims, within=["data_year"])


def newest_edition(spark: SparkSession, root: str) -> int:
    """The number of the newest whole edition, 0 if there is none."""
    if not path_exists(spark, f"{root}/years"):
        return 0
    return spark.read.schema(YEARS_SCHEMA).parquet(f"{root}/years").agg(F.coalesce(F.max("edition"), F.lit(0))).first()[0]


def _years(spark: SparkSession, root: str, edition: int) -> DataFrame:
    """(data_year, held_by) of an edition; none for edition 0."""
    if edition == 0:
        return spark.createDataFrame([], "data_year string, held_by int")
    return spark.read.schema(YEARS_SCHEMA).parquet(f"{root}/years").where(F.col("edition") == edition).drop("edition")


def read_edition(spark: SparkSession, root: str, edition: int) -> DataFrame:
    """All yearly reports as of an edition."""
    if not path_exists(spark, f"{root}/reports"):
        return spark.createDataFrame([], REPORT_SCHEMA)
    stored = spark.read.schema(f"{REPORT_SCHEMA}, held_by int").parquet(f"{root}/reports")
    held = stored.select("held_by", *COLUMNS)
    return join_null_safe(held, _years(spark, root, edition), ["data_year", "held_by"]).select(*COLUMNS)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows that two editions hold a different number of times, with both numbers."""
    sides = before.select(*COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    copies = sides.groupBy(*COLUMNS).agg(F.sum("old").alias("copies_before"), F.sum("new").alias("copies_after"))
    return copies.where("copies_before != copies_after")


def issue_edition(spark: SparkSession, latest: DataFrame, root: str) -> int:
    """Issue the next edition from current claim versions and return its number; see :func:`read_changes`."""
    last = newest_edition(spark, root)
    edition = last + 1
    with Staging(spark) as staging:
        # The report reads its claims several times; finding their current versions shuffles every landed row, so that is done once.
        claims = staging.stored(_parsed(latest), "current_claims")
        reports = staging.stored(_reports(claims), "yearly_reports")
        changes = f"{root}/changes/edition={edition}"
        report_changes(read_edition(spark, root, last), reports).write.mode("overwrite").parquet(changes)
        changed = spark.read.parquet(changes).select("data_year").distinct()
        (
            join_null_safe(reports, changed, ["data_year"])
            .repartition("data_year", "presc_state")
            .write.mode("overwrite")
            .partitionBy("data_year")
            .parquet(f"{root}/reports/held_by={edition}")
        )
        kept = join_null_safe(_years(spark, root, last), changed, ["data_year"], "left_anti")
        own = join_null_safe(reports.select("data_year").distinct(), changed, ["data_year"])
        years = kept.unionByName(own.withColumn("held_by", F.lit(edition)))
        years.coalesce(1).write.mode("overwrite").parquet(f"{root}/years/edition={edition}")
    return edition


def read_changes(spark: SparkSession, root: str, edition: int) -> DataFrame:
    """What an edition changed against the one before."""
    return spark.read.parquet(f"{root}/changes/edition={edition}")


YEARLY_REPORTS_SQL = f"""
WITH latest_rows AS ({LATEST_VERSIONS_SQL}),
parsed AS ({presets.PARSED_CLAIMS_SQL.replace("SELECT npi", "SELECT data_year, npi", 1).replace("FROM partd_prescriber_drug", "FROM latest_rows")}),
filled AS (
  SELECT * REPLACE (coalesce(tx_count, CAST(trunc(avg(tx_count) OVER (PARTITION BY data_year)) AS INTEGER)) AS tx_count) FROM parsed),
ranked AS (
  SELECT data_year, presc_id, presc_full_name, presc_state, tx_count, years_of_exp, total_day_supply, country_name,
         CAST(dense_rank() OVER (PARTITION BY data_year, presc_state ORDER BY tx_count ASC NULLS FIRST) AS INTEGER) AS rn
  FROM filled WHERE years_of_exp BETWEEN 20 AND 50)
SELECT * FROM ranked WHERE rn <= 5
"""
