"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (see :mod:`rxlens.plans.inputs`).  Jobs
that write (snapshots, catalog tables, databases, streams) keep their output
under the session's shared work folder, see :mod:`rxlens.workspace`.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens import workspace
from rxlens.functions import udfs
from rxlens.plans import (
    audits,
    costs,
    current,
    estimates,
    imputation,
    ingest,
    inputs,
    ordering,
    places,
    prescribing,
    presets,
    publish,
    summaries,
    validation,
    warehouse,
)
from rxlens.sinks import files as file_sinks
from rxlens.sinks import tables
from rxlens.sources.files import table_path
from rxlens.sources.schemas import CLEAN_CLAIMS_SCHEMA, RAW_CLAIMS_SCHEMA

log = logging.getLogger(__name__)


def clean_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places reduced to the six report columns, names upper-cased."""
    return inputs.clean_cities(spark, data_dir)


def clean_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed claim text turned into typed, filled claim rows."""
    return inputs.clean_claims(spark, data_dir)


def city_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes and distinct prescribers of every place having a prescriber."""
    return presets.city_report(inputs.clean_cities(spark, data_dir), inputs.clean_claims(spark, data_dir))


def city_report_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City report matching trimmed, upper-cased state and city on both sides."""
    return presets.city_report(
        inputs.clean_cities(spark, data_dir), inputs.clean_claims(spark, data_dir), normalize_keys=True
    )


def city_report_with_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City report that keeps each city's total claim count."""
    return presets.city_report(
        inputs.clean_cities(spark, data_dir), inputs.clean_claims(spark, data_dir), include_total=True
    )


def approx_prescribers_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City report with HyperLogLog++ distinct prescriber estimates."""
    return presets.city_report(
        inputs.clean_cities(spark, data_dir), inputs.clean_claims(spark, data_dir), approx=True
    )


def prescriber_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the claim rows of the five lowest claim counts (20-50 years' experience)."""
    return presets.prescriber_report(inputs.clean_claims(spark, data_dir))


def prescriber_report_highest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the claim rows of the five highest claim counts (20-50 years' experience)."""
    return presets.prescriber_report(inputs.clean_claims(spark, data_dir), descending=True)


# ---------------------------------------------------------------------------
# Summaries over the clean claims.



def state_cost_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: prescribers, claim rows, claims, days of supply, cost, cost per claim."""
    return summaries.state_cost_summary(inputs.clean_claims(spark, data_dir))


def specialty_cost_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty: prescribers, claims, cost and cost per claim."""
    return summaries.specialty_cost_summary(inputs.clean_claims(spark, data_dir))


def prescriber_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per prescriber number."""
    return summaries.prescriber_profile(inputs.clean_claims(spark, data_dir))


def drug_prescriber_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug: prescribers, states, rows and claims."""
    return summaries.drug_prescriber_reach(inputs.clean_claims(spark, data_dir))


def experience_band_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and prescribers per ten-year experience band."""
    return summaries.experience_band_summary(inputs.clean_claims(spark, data_dir))


def state_claim_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per state, ordered by total."""
    return summaries.state_claim_totals(inputs.clean_claims(spark, data_dir))


def top_drugs_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the ten drugs with the most claims."""
    return summaries.top_drugs_by_state(inputs.clean_claims(spark, data_dir))


def top_cost_prescribers_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the ten prescribers with the highest drug cost."""
    return summaries.top_cost_prescribers_by_state(inputs.clean_claims(spark, data_dir))


def prescriber_report_per_prescriber_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, prescribers with the five lowest total claims."""
    return summaries.prescriber_report_per_prescriber(inputs.clean_claims(spark, data_dir))


def extract_state_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the staged extract's claims against the current clean claims."""
    return summaries.extract_state_compare(inputs.claims_extract(spark, data_dir), inputs.clean_claims(spark, data_dir))


def city_prescriber_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers per 10,000 residents of each city-report place."""
    return summaries.city_prescriber_density(city_report_job(spark, data_dir))


def county_prescriber_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prescribers per county."""
    return summaries.county_prescriber_counts(inputs.clean_cities(spark, data_dir), inputs.clean_claims(spark, data_dir))


def unmatched_claim_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim (state, city) pairs that match no place."""
    return summaries.unmatched_claim_cities(inputs.clean_cities(spark, data_dir), inputs.clean_claims(spark, data_dir))


def city_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim city spellings differing only by case or surrounding spaces."""
    return summaries.city_name_variants(inputs.clean_claims(spark, data_dir))


def place_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose (state, upper-cased name) repeats."""
    return summaries.place_key_collisions(inputs.raw_places(spark, data_dir))


# ---------------------------------------------------------------------------
# Audits of the landed rows.


def late_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that arrived more than a day before the rest of their file."""
    return audits.late_row_report(inputs.raw_claims(spark, data_dir))


def file_ingest_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, kept rows, bad claim counts, late rows, arrival span."""
    return audits.file_ingest_audit(inputs.raw_claims(spark, data_dir))


def invalid_npi_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with a missing, malformed or wrongly check-digited prescriber number."""
    return audits.invalid_npi_rows(inputs.raw_claims(spark, data_dir))


def experience_parse_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How raw experience values fare under the cleaning rule."""
    return audits.experience_parse_audit(inputs.raw_claims(spark, data_dir))


def ge65_suppression_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how often 65-and-over totals are suppressed."""
    return audits.ge65_suppression_by_state(inputs.raw_claims(spark, data_dir))


def restatement_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, the keys it restates and how much their claims and costs moved."""
    return audits.restatement_deltas(inputs.raw_claims(spark, data_dir))


def generic_share_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the share of claims for generic drugs."""
    return audits.generic_share_by_state(inputs.raw_claims(spark, data_dir))


# ---------------------------------------------------------------------------
# Profiles, checks and counts.


def validate_clean_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile and duplicate count of both clean tables."""
    return validation.validate_clean_tables(inputs.clean_cities(spark, data_dir), inputs.clean_claims(spark, data_dir))


def claims_missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per clean claims column."""
    return validation.missing_profile(inputs.clean_claims(spark, data_dir))


def cities_missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per clean cities column."""
    return validation.missing_profile(inputs.clean_cities(spark, data_dir))


def duplicate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row duplicates of the clean claims."""
    return validation.duplicate_summary(inputs.clean_claims(spark, data_dir))


def dedupe_clean_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean claims with whole-row duplicates removed after imputation."""
    return validation.dedupe_clean_claims(inputs.clean_claims(spark, data_dir))


def mean_claim_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean claim count used to fill missing counts."""
    return validation.mean_claim_count(inputs.raw_claims(spark, data_dir))


def zip_token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes per place."""
    return validation.zip_token_count(inputs.raw_places(spark, data_dir))


def stamp_run_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims stamped with one run time, taken now to the second."""
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return validation.stamp_run_time(inputs.clean_claims(spark, data_dir), run_ts)


def stage_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of the job."""
    return validation.stage_row_counts(inputs.raw_places(spark, data_dir), inputs.raw_claims(spark, data_dir))


def sort_clean_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean claims sorted by state, city, prescriber and drug."""
    return ordering.sort_clean_claims(inputs.clean_claims(spark, data_dir))


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight clean claim rows in full-row order."""
    return ordering.preview_rows(inputs.clean_claims(spark, data_dir))


def number_claims_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claim rows numbered within each state."""
    return ordering.number_claims_by_state(inputs.clean_claims(spark, data_dir))


def rank_claims_with_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claim rows ranked within each state, with gaps after ties."""
    return ordering.rank_claims_with_gaps(inputs.clean_claims(spark, data_dir))


# ---------------------------------------------------------------------------
# Distributions, sketches and samples.


def cost_per_day_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows costing more than five times their drug's median per day."""
    return estimates.cost_per_day_outliers(inputs.clean_claims(spark, data_dir))


def approx_cost_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile cost per claim for every drug."""
    return estimates.approx_cost_quantiles(inputs.clean_claims(spark, data_dir))


def sample_claims_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of the clean claims, alike in every state."""
    return estimates.sample_by_group(inputs.clean_claims(spark, data_dir), 0.01, seed=42)


def approx_top_drugs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty drugs with the most claim rows, from bounded-memory summaries."""
    return estimates.approx_top_values(inputs.clean_claims(spark, data_dir), "drug_name", k=20)


# ---------------------------------------------------------------------------
# Ingest, snapshots, staging and archives.  Output goes below a fresh folder
# of the session's shared work root.


def ingest_claims_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed claims file of the folder as text, stored with its row count."""
    target = workspace.run_folder(spark, "ingested_claims")
    return ingest.store_ingest(spark, table_path(data_dir, inputs.CLAIMS), target, RAW_CLAIMS_SCHEMA)


def ingest_places_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every places file of the dimension folder with its embedded schema, stored with its row count."""
    return ingest.store_ingest(spark, table_path(data_dir, inputs.PLACES), workspace.run_folder(spark, "ingested_places"))


def export_city_report_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city report as a one-file Snappy ORC snapshot and read it back."""
    root = workspace.run_folder(spark, "city_report_snapshot")
    path = file_sinks.sink_orc(city_report_job(spark, data_dir), root, workspace.run_time_now(), max_files=1)
    return spark.read.orc(path)


def export_prescriber_report_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prescriber report as a Snappy Parquet snapshot of at most two files."""
    root = workspace.run_folder(spark, "prescriber_report_snapshot")
    path = file_sinks.sink_parquet(prescriber_report_job(spark, data_dir), root, workspace.run_time_now(), max_files=2)
    return spark.read.parquet(path)


def stage_clean_claims_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the clean claims as CSV with a header and read them back typed."""
    folder = workspace.run_folder(spark, "clean_claims_csv")
    file_sinks.sink_csv(inputs.clean_claims(spark, data_dir), folder)
    return file_sinks.read_csv_typed(spark, folder, CLEAN_CLAIMS_SCHEMA)


def archive_claims_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the clean claims as one bzip2 JSON-lines file and read it back typed."""
    root = workspace.run_folder(spark, "clean_claims_json")
    path = file_sinks.sink_json(inputs.clean_claims(spark, data_dir), root, workspace.run_time_now())
    return file_sinks.read_json_typed(spark, path, CLEAN_CLAIMS_SCHEMA)


def quarantine_unparsable_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing raw values to a quarantine table and the rows without any to a table of their own; return the first."""
    folder = workspace.run_folder(spark, "quarantine")
    bad, passed = audits.split_unparsable(inputs.raw_claims(spark, data_dir))
    bad.write.mode("overwrite").parquet(f"{folder}/unparsable_values")
    passed.write.mode("overwrite").parquet(f"{folder}/parsable_rows")
    return spark.read.parquet(f"{folder}/unparsable_values")


def upsert_latest_claims_job(spark: SparkSession, data_dir: str, table: str | None = None, batch: str = "landed") -> DataFrame:
    """Merge landed and restated rows into a current-state table (a new one unless ``table`` names it) and return it."""
    table = table or workspace.run_folder(spark, "latest_claims")
    current.merge_claims(inputs.raw_claims(spark, data_dir), table, batch)
    return current.current_claims(spark, table)


def withdraw_landed_file_job(spark: SparkSession, data_dir: str, source_file: str | None = None) -> DataFrame:
    """Take a landed file (the last by name unless given) back out of the current-state table; return what changed."""
    folder = workspace.run_folder(spark, "withdrawal")
    raw = inputs.raw_claims(spark, data_dir)
    source_file = source_file or raw.agg(F.max("source_file")).first()[0]
    current.merge_claims(raw, f"{folder}/table", "landed")
    changes = current.withdraw_file(spark, f"{folder}/table", source_file, f"{folder}/changes")
    return changes.select(
        "change", "npi", "drug_name", "data_year", "total_claim_count", "total_drug_cost", "source_file", "received_at"
    )


def prescriber_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of each prescriber's city, state and specialty."""
    table = workspace.run_folder(spark, "prescriber_history")
    current.extend_history(inputs.raw_claims(spark, data_dir), table, "landed")
    return current.prescriber_history(spark, table)


def publish_yearly_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports for every data year, each year published on its own; returns the city table."""
    root = workspace.run_folder(spark, "yearly_reports")
    cities = inputs.clean_cities(spark, data_dir)
    latest, _ = publish.stage_table(spark, publish.latest_versions(inputs.raw_claims(spark, data_dir), whole_rows=True), "latest_claims")
    for (year,) in latest.select("data_year").distinct().collect():
        publish.publish_year(cities, latest, year, root)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in presets.city_report(cities, presets.clean_claims(latest)).schema)
    report = spark.read.schema(f"{columns}, data_year string").parquet(f"{root}/city_report")
    return report.select("city", "state_name", "country_name", "population", "num_zips", "num_prescriber", "data_year")


def late_file_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data year, how long after its end the last restating file arrived."""
    return audits.late_file_latency(inputs.raw_claims(spark, data_dir))


def postal_code_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code, its places and their prescribers."""
    return places.postal_code_directory(inputs.raw_places(spark, data_dir), inputs.clean_claims(spark, data_dir))


def nearest_served_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place without a prescriber, the nearest one that has any."""
    return places.nearest_served_place(inputs.raw_places(spark, data_dir), inputs.clean_claims(spark, data_dir))


def resolve_claim_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim city spelling with the place it most likely means."""
    return places.resolve_claim_cities(inputs.raw_places(spark, data_dir), inputs.clean_claims(spark, data_dir))


def token_count_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of three place columns, from query text that calls the function by name."""
    udfs.register_functions(spark)
    return spark.sql(
        "SELECT place_id, token_count(city) AS city_tokens, token_count(county_name) AS county_tokens, "
        "token_count(zips) AS zip_tokens FROM {places}",
        places=inputs.raw_places(spark, data_dir),
    )


def yearly_drug_cost_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug and data year, total cost of current versions and the change from the year before."""
    return publish.yearly_drug_cost_change(publish.latest_versions(inputs.raw_claims(spark, data_dir)))


def prescriber_state_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers whose states or cities change between data years, from current versions."""
    # Repeats don't count here, so Spark leaves out the comparison of whole rows and the columns it would need.
    return publish.prescriber_moves(publish.latest_versions(inputs.raw_claims(spark, data_dir), whole_rows=True))


def overwrite_prescriber_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the partitioned prescriber table with the current report in one step and read it back."""
    # Used only if the database is new to the session: a fresh folder, so a
    # previous process's files are never adopted into this run's table.
    location = workspace.run_folder(spark, "catalog")
    table = "prescribers.df_current_prescriber"
    tables.table_swap(spark, prescriber_report_job(spark, data_dir), table, ["presc_state"], location)
    return spark.table(table)


# ---------------------------------------------------------------------------
# Prescriber-level analysis.


def shared_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriber numbers linked by a shared name in a state or city, transitively."""
    workspace.work_root(spark)  # components checkpoint their rounds there
    return prescribing.shared_identity_groups(inputs.clean_claims(spark, data_dir))


def prescriber_drug_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers clustered by the mix of drugs they prescribe."""
    return prescribing.prescriber_drug_clusters(inputs.clean_claims(spark, data_dir))


def predict_specialty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescriber's specialty, predicted from its drugs where missing or held out to measure accuracy."""
    workspace.work_root(spark)
    folder = workspace.run_folder(spark, "specialties")
    prescribing.predict_specialty(inputs.drug_mix(spark, data_dir)).write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    prescribing.specialty_accuracy(predictions).write.parquet(f"{folder}/accuracy")
    log.info("specialties predicted: %s", spark.read.parquet(f"{folder}/accuracy").first())
    return predictions


def drugs_prescribed_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of drugs that the same prescribers use, and how much more often than by chance."""
    workspace.work_root(spark)
    return prescribing.drugs_prescribed_together(inputs.drug_mix(spark, data_dir))


def prescriber_cost_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescriber's drug cost against the national cost of the same drugs."""
    latest, _ = publish.stage_table(spark, publish.latest_versions(inputs.raw_claims(spark, data_dir), whole_rows=True), "latest_claims")
    return costs.prescriber_cost_index(latest)


def yearly_totals_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data year's claims and cost as known at the end of every month."""
    return costs.yearly_totals_as_known(inputs.raw_claims(spark, data_dir))


def repair_prescriber_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right number for every malformed or mistyped prescriber number."""
    workspace.work_root(spark)
    return audits.repair_prescriber_numbers(inputs.raw_claims(spark, data_dir))


def load_claims_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current claims into a star schema and read every fact through its dimensions."""
    root = workspace.run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, inputs.raw_places(spark, data_dir), inputs.raw_claims(spark, data_dir), root)
    return warehouse.read_claims(spark, root)


def estimate_missing_claim_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each missing claim count, estimated from the row's other values; the error on held-out rows is stored beside."""
    folder = workspace.run_folder(spark, "claim_counts")
    raw = inputs.raw_claims(spark, data_dir)
    imputation.estimate_missing_claim_counts(raw).write.parquet(f"{folder}/estimates")
    estimated = spark.read.parquet(f"{folder}/estimates")
    imputation.estimate_errors(estimated, imputation.training_mean(raw)).write.parquet(f"{folder}/errors")
    log.info("claim counts estimated: %s", spark.read.parquet(f"{folder}/errors").first())
    return estimated
