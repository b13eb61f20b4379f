"""Tables kept current batch by batch: claim versions and the prescriber history.

A load writes its own rows as one batch folder and touches no other, so its cost
depends on the batch, loading it again replaces it, and a stop can't harm what
earlier loads stored.  Reading puts the batches together; the outcome is the same
whatever order they came in.

Superseded versions stay stored, because a file that turns out to be wrong can
be withdrawn, and then the versions that it had replaced count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions import columns as C
from rxlens.plans.publish import LATEST_VERSIONS_SQL, claim_versions, latest_versions
from rxlens.sources.files import path_exists
from rxlens.sources.schemas import RAW_CLAIMS_SCHEMA

VERSIONS_SCHEMA = T.StructType([*RAW_CLAIMS_SCHEMA.fields, T.StructField("data_year", T.StringType())])
OBSERVATIONS_SCHEMA = "npi string, received_at timestamp, city string, state string, specialty string"


def _without_withdrawn(rows: DataFrame, table: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{table}/withdrawn"
    if not path_exists(spark, path):
        return rows
    names = spark.read.schema("source_file string").parquet(path)
    return rows.join(names, rows["source_file"] == names["source_file"], "left_anti")


def merge_claims(rows: DataFrame, table: str, batch: str | int) -> None:
    """Add landed claim rows to the current-state table as ``batch``, but for those of withdrawn files.

    Every task stores its own rows.  Readers have to compare the versions of all
    batches anyway, so a load doesn't bring those of its own together first.
    """
    claim_versions(_without_withdrawn(rows, table)).write.mode("overwrite").parquet(f"{table}/versions/batch={batch}")


def _versions(spark: SparkSession, table: str) -> DataFrame:
    stored = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{table}/versions").select(*VERSIONS_SCHEMA.names)
    return _without_withdrawn(stored, table)


def current_claims(spark: SparkSession, table: str) -> DataFrame:
    """The current version of each (npi, drug, data year) over all batches."""
    return latest_versions(_versions(spark, table), whole_rows=True)


def withdraw_file(spark: SparkSession, table: str, source_file: str, changes: str) -> DataFrame:
    """Take a file's rows out of the current-state table and keep later loads from bringing them back.

    Returns the rows that left the table (change ``removed``) and the earlier
    versions now current again (``restored``), which are written to ``changes``
    before the withdrawal takes effect.  A second withdrawal changes nothing.
    """
    rows = _versions(spark, table)
    own = F.col("source_file") == source_file
    keys = rows.where(own).select("npi", "drug_name").distinct()
    year = C.data_year(F.lit(source_file))
    key = Window.partitionBy("npi", "drug_name")
    touched = (
        rows.where(F.col("data_year").eqNullSafe(year))
        .join(keys, ["npi", "drug_name"], "left_semi")
        .withColumn("__newest", F.max("received_at").over(key))
        .withColumn("__newest_other", F.max(F.when(~own, F.col("received_at"))).over(key))
    )
    at = F.col("received_at")
    change = F.when(own & (at == F.col("__newest")), "removed").when(
        ~own & (at == F.col("__newest_other")) & (at < F.col("__newest")), "restored"
    )
    found = touched.select(change.alias("change"), *VERSIONS_SCHEMA.names).where(F.col("change").isNotNull())
    found.dropDuplicates().write.mode("overwrite").parquet(changes)
    spark.createDataFrame([(source_file,)], "source_file string").write.mode("append").parquet(f"{table}/withdrawn")
    return spark.read.parquet(changes)


def _observations(rows: DataFrame) -> DataFrame:
    """What each prescriber's rows said at each time; of several at one time, the greatest."""
    seen = rows.select(
        "npi",
        "received_at",
        F.struct(
            C.normalized_key("nppes_provider_city").alias("city"),
            C.normalized_key("nppes_provider_state").alias("state"),
            C.normalized_key("specialty_description").alias("specialty"),
        ).alias("seen"),
    ).where("npi IS NOT NULL AND seen.city IS NOT NULL AND seen.state IS NOT NULL AND seen.specialty IS NOT NULL")
    return seen.groupBy("npi", "received_at").agg(F.max("seen").alias("seen")).select("npi", "received_at", "seen.*")


def extend_history(rows: DataFrame, table: str, batch: str | int) -> None:
    """Add landed claim rows, early or late, to the history table as ``batch``."""
    _observations(rows).write.mode("overwrite").parquet(f"{table}/batch={batch}")


def prescriber_history(spark: SparkSession, table: str) -> DataFrame:
    """Periods in which a prescriber's city, state and specialty stayed the same; the last one is open."""
    stored = spark.read.schema(OBSERVATIONS_SCHEMA).parquet(table)
    seen = stored.groupBy("npi", "received_at").agg(F.max(F.struct("city", "state", "specialty")).alias("seen"))
    in_time = Window.partitionBy("npi").orderBy("received_at")
    starts = seen.withColumn("before", F.lag("seen").over(in_time)).where(~F.col("seen").eqNullSafe(F.col("before")))
    return starts.select(
        "npi",
        "seen.city",
        "seen.state",
        "seen.specialty",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"),
    )


# The greatest file of the table is the one withdrawn.
WITHDRAW_FILE_SQL = f"""
WITH before AS ({LATEST_VERSIONS_SQL}),
after AS ({LATEST_VERSIONS_SQL.replace(
    "FROM partd_prescriber_drug WHERE",
    "FROM partd_prescriber_drug WHERE source_file < (SELECT max(source_file) FROM partd_prescriber_drug) AND",
)}),
changes AS (
  SELECT 'removed' AS change, * FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
  UNION ALL SELECT 'restored', * FROM (SELECT * FROM after EXCEPT SELECT * FROM before))
SELECT change, npi, drug_name, data_year, total_claim_count, total_drug_cost, source_file, received_at FROM changes
"""

PRESCRIBER_HISTORY_SQL = """
WITH seen AS (
  SELECT npi, received_at, max({'a': upper(trim(nppes_provider_city, ' ')), 'b': upper(trim(nppes_provider_state, ' ')),
                                'c': upper(trim(specialty_description, ' '))}) AS v
  FROM partd_prescriber_drug
  WHERE npi IS NOT NULL AND nppes_provider_city IS NOT NULL AND nppes_provider_state IS NOT NULL
    AND specialty_description IS NOT NULL
  GROUP BY npi, received_at),
starts AS (
  SELECT * FROM seen
  QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY npi ORDER BY received_at))
SELECT npi, v.a AS city, v.b AS state, v.c AS specialty, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY npi ORDER BY received_at) AS valid_to
FROM starts
"""
