"""Publishing: the whole job end to end, reruns, merges and current versions.

``publish_reports`` loads both landing folders, cleans, validates, builds the
two reports and publishes each to a file snapshot, a partitioned catalog table
and (optionally) a database.  Each report is computed once: it is stored in the
shared work folder first, and all sinks read it from there, so a lost executor
never recomputes a report.  The clean
claims are staged once as Parquet in the shared work folder for the validation
and both reports; the landed text is scanned and parsed once, and the fill
mean is read from the staged Parquet.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions import columns as C
from rxlens import workspace
from rxlens.plans import presets
from rxlens.plans.validation import validate_clean_tables
from rxlens.sinks import files as file_sinks
from rxlens.sinks import jdbc, tables
from rxlens.sources.files import scan_folder
from rxlens.sources.schemas import RAW_CLAIMS_SCHEMA

log = logging.getLogger(__name__)


@dataclass
class PublishTargets:
    """Where one publication goes.  Database settings are optional."""

    output_root: str
    city_table: str = "cities.df_city"
    prescriber_table: str = "prescribers.df_prescriber"
    catalog_location: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: Mapping[str, str] = field(default_factory=dict)
    city_db_table: str = "df_city"
    prescriber_db_table: str = "df_presc"
    jdbc_partitions: int | None = 8


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet under a fresh folder of the shared work root and read it back.

    Later steps read only the columns they need from the staged files, and a
    lost executor costs a re-read of files rather than a recomputation from
    the landed text.  Returns the staged DataFrame and its run folder, which
    the caller removes once nothing reads it any more.
    """
    folder = workspace.run_folder(spark, "staging")
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}"), folder


class Staging:
    """Tables stored for the time of one run; their folders go when it ends, whether it succeeds or fails."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        folder = workspace.run_folder(self.spark, "staging")
        self.folders.append(folder)  # noted first, so that a write that fails is removed too
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return self.spark.read.parquet(f"{folder}/{name}")

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *failure: object) -> None:
        for folder in self.folders:
            workspace.remove_run_folder(self.spark, folder)


def run_concurrently(*steps: Callable[[], object]) -> list[object]:
    """Run independent steps, each of which submits Spark jobs, from parallel driver threads.

    Spark schedules jobs from several threads side by side, so steps that
    cannot fill the cluster on their own (a one-file snapshot, a database
    write) overlap instead of queueing.  Results come back in step order; the
    first failure is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]


def _report_root(targets: PublishTargets, report: str) -> str:
    """Each report keeps its snapshots in its own folder below the output root."""
    return f"{targets.output_root.rstrip('/')}/{report}"


def _count_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def publish_reports(
    spark: SparkSession,
    places_folder: str,
    claims_folder: str,
    targets: PublishTargets,
    run_ts: dt.datetime,
    dedupe: bool = False,
) -> DataFrame:
    """Run the whole job once and return (report, row_count) for both reports.

    A validation finding is recorded next to the snapshots and never stops the
    job; a failed read or write raises.  With ``dedupe`` whole-row duplicates
    of the clean claims are removed after the fill (the fill mean still counts
    every copy) and before the reports.
    """
    places = scan_folder(spark, places_folder)
    raw = scan_folder(spark, claims_folder, RAW_CLAIMS_SCHEMA)
    cities = presets.clean_cities(places)
    with Staging(spark) as staging:
        # The landed text is parsed once into the staged table; the fill mean is
        # then a one-column read of the staged Parquet, not a second text scan.
        claims = presets.fill_claim_counts(staging.stored(presets.parse_claim_rows(raw), "parsed_claims"))
        if dedupe:
            claims = staging.stored(claims.dropDuplicates(), "clean_claims")
        return _publish(spark, cities, claims, targets, run_ts, staging)


def _publish(
    spark: SparkSession, cities: DataFrame, claims: DataFrame, targets: PublishTargets, run_ts: dt.datetime, staging: Staging
) -> DataFrame:
    findings_path = f"{targets.output_root.rstrip('/')}/validation_{run_ts.strftime(file_sinks.SNAPSHOT_TIME_FORMAT)}"
    city, city_obs = _count_rows(presets.city_report(cities, claims), "city_report")
    presc, presc_obs = _count_rows(presets.prescriber_report(claims), "prescriber_report")

    def record_findings() -> None:
        validate_clean_tables(cities, claims).repartition(1).write.mode("overwrite").parquet(findings_path)
        flagged = spark.read.parquet(findings_path).where(
            (F.col("missing_count") > 0) | (F.col("duplicate_rows") > 0)
        ).count()
        if flagged:
            log.warning("validation recorded %d column findings in %s", flagged, findings_path)

    # Each report is stored once by as many tasks as it needs; only its snapshot goes through one or two.
    stages = run_concurrently(
        record_findings, lambda: staging.stored(city, "city_report"), lambda: staging.stored(presc, "prescriber_report")
    )
    city_written, presc_written = stages[1:]
    sinks = [
        lambda: file_sinks.sink_orc(city_written, _report_root(targets, "city"), run_ts, max_files=1),
        lambda: file_sinks.sink_parquet(presc_written, _report_root(targets, "prescriber"), run_ts, max_files=2),
        lambda: tables.table_append(spark, city_written, targets.city_table, ["state_name"], targets.catalog_location),
        lambda: tables.table_append(
            spark, presc_written, targets.prescriber_table, ["presc_state"], targets.catalog_location
        ),
    ]
    if targets.jdbc_url:
        sinks += [
            lambda: jdbc.jdbc_append(
                city_written, targets.jdbc_url, targets.city_db_table, targets.jdbc_properties, targets.jdbc_partitions
            ),
            lambda: jdbc.jdbc_append(
                presc_written, targets.jdbc_url, targets.prescriber_db_table, targets.jdbc_properties, targets.jdbc_partitions
            ),
        ]
    run_concurrently(*sinks)
    counts = [
        ("city_report", int(city_obs.get["rows"])),
        ("prescriber_report", int(presc_obs.get["rows"])),
    ]
    return spark.createDataFrame(counts, "report string, row_count bigint")


def compare_rows(report: DataFrame, held: DataFrame) -> DataFrame:
    """One row: rows of the report and of a sink, and how many of each the other side lacks.

    Rows are compared by the report's columns as text, null and '' alike, and
    counted by their number of copies.
    """

    def side(df: DataFrame, expected: int, found: int) -> DataFrame:
        values = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in report.columns])
        return df.select(values.alias("row"), F.lit(expected).alias("expected"), F.lit(found).alias("found"))

    copies = side(report, 1, 0).unionByName(side(held, 0, 1)).groupBy("row").agg(
        F.sum("expected").alias("expected"), F.sum("found").alias("found")
    )
    lacking = F.col("expected") - F.col("found")
    counts = {"expected_rows": F.col("expected"), "found_rows": F.col("found"),
              "missing_rows": F.greatest(lacking, F.lit(0)), "surplus_rows": F.greatest(-lacking, F.lit(0))}
    return copies.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in counts.items()])


def audit_published_reports(
    spark: SparkSession, cities: DataFrame, claims: DataFrame, targets: PublishTargets, run_ts: dt.datetime
) -> DataFrame:
    """Per report and sink, how the rows held there differ from the report itself; changes no sink."""
    city, presc = presets.city_report(cities, claims), presets.prescriber_report(claims)
    found = []
    for name, root, fmt, report, table, db_table in (
        ("city_report", "city", "orc", city, targets.city_table, targets.city_db_table),
        ("prescriber_report", "prescriber", "parquet", presc, targets.prescriber_table, targets.prescriber_db_table),
    ):
        report, _ = stage_table(spark, report, name)
        held = {
            "files": spark.read.format(fmt).load(file_sinks.snapshot_folder(_report_root(targets, root), run_ts)),
            "catalog": spark.table(table),
        }
        if targets.jdbc_url:
            held["database"] = jdbc.jdbc_read(spark, targets.jdbc_url, db_table, targets.jdbc_properties)
        for sink, rows in held.items():
            found.append(compare_rows(report, rows).select(F.lit(name).alias("report"), F.lit(sink).alias("sink"), "*"))
    return reduce(DataFrame.unionByName, found)


def append_report_tables(
    spark: SparkSession,
    city_report: DataFrame,
    prescriber_report: DataFrame,
    city_table: str = "cities.df_city",
    prescriber_table: str = "prescribers.df_prescriber",
    location: str | None = None,
) -> None:
    """Append both reports to their partitioned catalog tables (not idempotent)."""
    tables.table_append(spark, city_report, city_table, ["state_name"], location)
    tables.table_append(spark, prescriber_report, prescriber_table, ["presc_state"], location)


def append_report_database(
    city_report: DataFrame,
    prescriber_report: DataFrame,
    url: str,
    properties: Mapping[str, str],
    city_db_table: str = "df_city",
    prescriber_db_table: str = "df_presc",
) -> None:
    """Append both reports to database tables, creating them when absent."""
    jdbc.jdbc_append(city_report, url, city_db_table, properties)
    jdbc.jdbc_append(prescriber_report, url, prescriber_db_table, properties)


def republish_run(
    spark: SparkSession,
    cities: DataFrame,
    claims: DataFrame,
    targets: PublishTargets,
    run_ts: dt.datetime,
) -> str:
    """Publish one run so that every sink holds exactly one copy of its reports.

    Safe to call again after a stop at any point: the snapshot folders are
    replaced, the catalog tables are partitioned by run time first and only
    the run's partitions are replaced, and the database rows of the run are
    deleted before they are appended.  A completion marker is written last.
    Returns the marker folder.
    """
    run_id = run_ts.strftime(file_sinks.SNAPSHOT_TIME_FORMAT)
    stamp = C.run_timestamp(run_ts)
    with Staging(spark) as staging:
        claims = staging.stored(claims, "clean_claims")
        city = presets.city_report(cities, claims).withColumn("run_ts", stamp)
        presc = presets.prescriber_report(claims).withColumn("run_ts", stamp)
        city_path = file_sinks.sink_orc(city, _report_root(targets, "city"), run_ts, max_files=1)
        presc_path = file_sinks.sink_parquet(presc, _report_root(targets, "prescriber"), run_ts, max_files=2)
    city_written = spark.read.orc(city_path)
    presc_written = spark.read.parquet(presc_path)
    tables.table_replace_partitions(
        spark, city_written, targets.city_table, ["run_ts", "state_name"], targets.catalog_location
    )
    tables.table_replace_partitions(
        spark, presc_written, targets.prescriber_table, ["run_ts", "presc_state"], targets.catalog_location
    )
    if targets.jdbc_url:
        for df, table in ((city_written, targets.city_db_table), (presc_written, targets.prescriber_db_table)):
            jdbc.jdbc_execute(spark, targets.jdbc_url, targets.jdbc_properties, f"DELETE FROM {table} WHERE \"run_id\" = ?", [run_id])
            jdbc.jdbc_append(
                df.withColumn("run_id", F.lit(run_id)), targets.jdbc_url, table, targets.jdbc_properties, targets.jdbc_partitions
            )
    marker = f"{targets.output_root.rstrip('/')}/_runs/run_id={run_id}"
    spark.createDataFrame([(run_id, dt.datetime.now(dt.timezone.utc))], "run_id string, completed_at timestamp").repartition(
        1
    ).write.mode("overwrite").parquet(marker)
    return marker


def merge_by_key(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` whose key is absent from ``updates``, plus every update row.

    Keys compare exactly with null equal to null.  A key present on both sides
    takes only the update rows, however many either side holds.
    """
    update_keys = updates.select(*keys).distinct()
    cond = None
    for k in keys:
        term = existing[k].eqNullSafe(update_keys[k])
        cond = term if cond is None else cond & term
    kept = existing.join(update_keys, cond, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))


def merge_into_table(spark: SparkSession, updates: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into a catalog table by key and write the table back.

    The merged rows are checkpointed to the shared checkpoint folder before the
    table is replaced, because a table cannot be overwritten from a plan that
    still reads it.  Returns the table as written.
    """
    merged = merge_by_key(spark.table(table), updates, keys).checkpoint(eager=True)
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    writer = merged.write.mode("overwrite").format("parquet")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.saveAsTable(table)
    return spark.table(table)


def claim_versions(raw: DataFrame) -> DataFrame:
    """Landed rows that can be a version of their (npi, drug, data year): both named, and received at a known time."""
    rows = raw.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull() & F.col("received_at").isNotNull())
    return rows if "data_year" in rows.columns else rows.withColumn("data_year", C.data_year("source_file"))


def latest_versions(raw: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The current version of each (npi, drug, data year) from landed and restated rows.

    For each key the rows received at the key's latest time are kept; rows
    equal in every column collapse to one.  The result is the same whatever
    order the rows came in, and applying it again changes nothing, so it can
    merge a current-state table with a batch of new rows: ``latest_versions(
    current.unionByName(batch))``.

    Equal rows are told by a fingerprint of the whole row, so that only the columns
    the caller goes on to use are shuffled.  A caller that keeps every column, or
    takes distinct values anyway, sets ``whole_rows``, which compares the columns themselves.
    """
    key, rows = ["npi", "drug_name", "data_year"], claim_versions(raw)
    marked = rows if whole_rows else rows.withColumn("__fp", C.row_fingerprint(raw.schema))
    newest = Window.partitionBy(*key).orderBy(F.col("received_at").desc())
    current = marked.withColumn("__rank", F.rank().over(newest)).where("__rank = 1").drop("__rank")
    return current.dropDuplicates(None if whole_rows else [*key, "__fp"]).select(*rows.columns)


def publish_year(cities: DataFrame, latest: DataFrame, year: str | None, root: str) -> None:
    """Replace one data year of both report tables below ``root``, also where it yields no rows.

    ``latest`` holds current claim versions.  The mean that fills missing claim
    counts is taken within the year.
    """
    claims = presets.clean_claims(latest.where(F.col("data_year").eqNullSafe(F.lit(year))))
    slot = "data_year=" + ("__HIVE_DEFAULT_PARTITION__" if year is None else year)
    presets.city_report(cities, claims).write.mode("overwrite").parquet(f"{root}/city_report/{slot}")
    presets.prescriber_report(claims).write.mode("overwrite").parquet(f"{root}/prescriber_report/{slot}")


def yearly_drug_cost_change(latest: DataFrame) -> DataFrame:
    """Per drug and data year: total cost, the year before's total and the change."""
    totals = latest.groupBy("drug_name", "data_year").agg(
        C.exact_money_sum(C.parse_decimal("total_drug_cost")).alias("total_cost")
    )
    year = F.col("data_year").cast(T.IntegerType())
    order = Window.partitionBy("drug_name").orderBy(year)
    prev = F.when(F.lag(year).over(order) == year - 1, F.lag("total_cost").over(order))
    return totals.withColumn("prev_cost", prev).select(
        "drug_name",
        "data_year",
        "total_cost",
        "prev_cost",
        (F.col("total_cost") - F.col("prev_cost")).alias("change"),
    )


LATEST_VERSIONS_SQL = """
WITH rows AS (
  SELECT *, CASE WHEN regexp_extract(source_file, 'partd_([0-9]{4})', 1) = '' THEN NULL
                 ELSE regexp_extract(source_file, 'partd_([0-9]{4})', 1) END AS data_year
  FROM partd_prescriber_drug WHERE npi IS NOT NULL AND drug_name IS NOT NULL),
latest AS (
  SELECT npi, drug_name, data_year, max(received_at) AS m FROM rows GROUP BY npi, drug_name, data_year)
SELECT DISTINCT rows.* FROM rows JOIN latest
  ON rows.npi = latest.npi AND rows.drug_name = latest.drug_name
 AND rows.data_year IS NOT DISTINCT FROM latest.data_year AND rows.received_at = latest.m
"""

YEARLY_DRUG_COST_CHANGE_SQL = (
    "WITH latest_rows AS (" + LATEST_VERSIONS_SQL + """),
t AS (
  SELECT drug_name, data_year,
         CAST(coalesce(sum(CASE WHEN NOT isnan(c) THEN CAST(c AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS total_cost
  FROM (SELECT drug_name, data_year,
               CASE WHEN regexp_matches(total_drug_cost, '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$')
                         THEN TRY_CAST(trim(total_drug_cost) AS DOUBLE)
                    WHEN regexp_matches(total_drug_cost, '^ *[Nn][Aa][Nn] *$') THEN CAST('NaN' AS DOUBLE) END AS c
        FROM latest_rows) AS p
  GROUP BY drug_name, data_year)
SELECT t.drug_name, t.data_year, t.total_cost, p.total_cost AS prev_cost, t.total_cost - p.total_cost AS change
FROM t LEFT JOIN t AS p
  ON t.drug_name = p.drug_name AND CAST(t.data_year AS INTEGER) = CAST(p.data_year AS INTEGER) + 1
"""
)

# The merged city report: rows of the report built from the staged extract
# whose (state_name, city, country_name) is absent from the current report,
# plus every row of the current report.
MERGE_CITY_REPORT_SQL = (
    presets.CLEAN_TABLES_SQL
    + """
, report AS (
  SELECT city, state_name, country_name, population,
         CAST(coalesce(length(zips) - length(replace(zips, ' ', '')) + 1, -1) AS INTEGER) AS num_zips,
         num_prescriber
  FROM clean_cities
  JOIN (SELECT presc_state, presc_city, count(DISTINCT presc_id) AS num_prescriber
        FROM clean_claims GROUP BY presc_state, presc_city) AS p
    ON state_id = presc_state AND city = presc_city),
target AS (
  SELECT city, state_name, country_name, population,
         CAST(coalesce(length(zips) - length(replace(zips, ' ', '')) + 1, -1) AS INTEGER) AS num_zips,
         num_prescriber
  FROM clean_cities
  JOIN (SELECT presc_state, presc_city, count(DISTINCT CAST(presc_id AS VARCHAR)) AS num_prescriber
        FROM claims_extract GROUP BY presc_state, presc_city) AS p
    ON state_id = presc_state AND city = presc_city)
SELECT * FROM target t
WHERE NOT EXISTS (
  SELECT 1 FROM report r
  WHERE r.state_name IS NOT DISTINCT FROM t.state_name AND r.city IS NOT DISTINCT FROM t.city
    AND r.country_name IS NOT DISTINCT FROM t.country_name)
UNION ALL
SELECT * FROM report
"""
)


def prescriber_moves(latest: DataFrame) -> DataFrame:
    """Prescribers whose states or cities change from one data year to the next.

    From current claim versions: per (npi, data year) the distinct states and
    cities (texts exact, '|'-joined in code-point order); a row is output for
    each year whose sets differ from the prescriber's previous data year.
    Each prescriber's window holds one row per data year.
    """
    per_year = latest.groupBy("npi", "data_year").agg(
        F.array_join(F.array_sort(F.collect_set("nppes_provider_state")), "|").alias("states"),
        F.array_join(F.array_sort(F.collect_set("nppes_provider_city")), "|").alias("cities"),
    )
    w = Window.partitionBy("npi").orderBy(F.col("data_year").asc_nulls_first())
    steps = per_year.select(
        "npi",
        F.lag("data_year").over(w).alias("from_year"),
        F.col("data_year").alias("to_year"),
        F.lag("states").over(w).alias("from_states"),
        F.col("states").alias("to_states"),
        F.lag("cities").over(w).alias("from_cities"),
        F.col("cities").alias("to_cities"),
        (F.row_number().over(w) > 1).alias("__has_prev"),
    )
    return steps.where(
        F.col("__has_prev")
        & (~F.col("from_states").eqNullSafe(F.col("to_states")) | ~F.col("from_cities").eqNullSafe(F.col("to_cities")))
    ).drop("__has_prev")


PRESCRIBER_MOVES_SQL = (
    "WITH latest_rows AS (" + LATEST_VERSIONS_SQL + """),
per_year AS (
  SELECT npi, data_year,
         coalesce(string_agg(DISTINCT nppes_provider_state, '|' ORDER BY nppes_provider_state), '') AS states,
         coalesce(string_agg(DISTINCT nppes_provider_city, '|' ORDER BY nppes_provider_city), '') AS cities
  FROM latest_rows GROUP BY npi, data_year),
steps AS (
  SELECT npi, lag(data_year) OVER w AS from_year, data_year AS to_year,
         lag(states) OVER w AS from_states, states AS to_states,
         lag(cities) OVER w AS from_cities, cities AS to_cities,
         row_number() OVER w > 1 AS has_prev
  FROM per_year WINDOW w AS (PARTITION BY npi ORDER BY data_year ASC NULLS FIRST))
SELECT npi, from_year, to_year, from_states, to_states, from_cities, to_cities FROM steps
WHERE has_prev AND (from_states IS DISTINCT FROM to_states OR from_cities IS DISTINCT FROM to_cities)
"""
)
