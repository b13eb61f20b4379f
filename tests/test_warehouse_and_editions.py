"""The claims warehouse, reissued reports and estimated claim counts."""

import datetime as dt

from conftest import assert_same_rows, duck_for, norm_rows
from pyspark.sql import functions as F

from rxlens.plans import editions, imputation, inputs, jobs, warehouse
from rxlens.plans.publish import latest_versions
from rxlens.sources.schemas import RAW_CLAIMS_SCHEMA


def made_up_claims(spark, rows):
    """Made-up claims from (number, drug, count, year, month received)."""
    names = RAW_CLAIMS_SCHEMA.names
    full = []
    for npi, drug, count, year, month in rows:
        values = {"npi": npi, "drug_name": drug, "total_claim_count": count, "source_file": f"partd_{year}_{month}.csv",
                  "nppes_provider_state": "CA", "nppes_provider_city": " anytown", "years_of_exp": "30",
                  "received_at": dt.datetime(2019, month, 1, tzinfo=dt.timezone.utc)}
        full.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(full, RAW_CLAIMS_SCHEMA)


def test_warehouse_holds_the_current_claims(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        root = f"{tmp_path}/{folder.rsplit('/', 1)[-1]}"
        warehouse.load_warehouse(spark, inputs.raw_places(spark, folder), inputs.raw_claims(spark, folder), root)
        assert_same_rows(warehouse.read_claims(spark, root), duck_for(folder), warehouse.WAREHOUSE_CLAIMS_SQL)


def test_keys_stay_when_claims_are_loaded_again_or_added(spark, small_dir, tmp_path):
    places, raw, root = inputs.raw_places(spark, small_dir), inputs.raw_claims(spark, small_dir), str(tmp_path)
    half = raw.where(F.crc32("npi") % 2 == 0)
    versions = [warehouse.load_warehouse(spark, places, rows, root) for rows in (half, half, raw)]
    assert versions == [1, 2, 3] and warehouse.newest_version(spark, root) == 3
    assert norm_rows(warehouse.read_table(spark, root, "claim", 1).collect()) == norm_rows(warehouse.read_table(spark, root, "claim", 2).collect())
    for name, natural in warehouse.DIMENSIONS.items():
        first, again, more = (dict(warehouse.read_table(spark, root, name, v).select(natural, f"{name}_key").collect()) for v in versions)
        assert first == again and first.items() <= more.items()
        assert len(set(more.values())) == len(more) == warehouse.read_table(spark, root, name).count()


def test_current_versions_are_the_same_however_repeats_are_told(spark):
    rows = [("1", "A", "5", 2014, 1), ("1", "A", "6", 2014, 2), ("1", "A", "6", 2014, 2), (None, "A", "1", 2014, 1), ("2", "", None, 2015, 1)]
    claims = made_up_claims(spark, rows)
    # Copies that differ in one column, null or empty, are versions of their own; a whole second copy is not.
    raw = claims.unionByName(claims).unionByName(claims.withColumn("specialty_description", F.lit(""))).unionByName(claims.withColumn("generic_name", F.lit("")))
    narrow, whole = latest_versions(raw), latest_versions(raw, whole_rows=True)
    assert narrow.schema == whole.schema
    assert norm_rows(narrow.collect()) == norm_rows(whole.collect())
    assert norm_rows(narrow.select("npi", "total_claim_count").collect()) == norm_rows([("1", "6")] * 3 + [("2", None)] * 3)


def test_finding_current_versions_moves_only_columns_in_use(spark, small_dir):
    latest = latest_versions(inputs.raw_claims(spark, small_dir))
    plan = latest.select("npi", "total_claim_count")._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("specialty_description" in line for line in grouped)


def test_prescriber_moves_need_no_fingerprints(spark, small_dir):
    plan = jobs.prescriber_state_moves_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" not in plan and "specialty_description" not in plan.split("Relation [")[0]


def test_yearly_reports_match_their_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        latest = latest_versions(inputs.raw_claims(spark, folder))
        assert_same_rows(editions.yearly_reports(latest), duck_for(folder), editions.YEARLY_REPORTS_SQL)


def test_yearly_means_reach_the_claims_without_a_shuffle_by_year(spark, small_dir, tmp_path):
    latest_versions(inputs.raw_claims(spark, small_dir)).write.parquet(f"{tmp_path}/latest")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "20k")  # below the size of the claims
    try:
        report = editions.yearly_reports(spark.read.parquet(f"{tmp_path}/latest"))
        assert "Exchange hashpartitioning" not in report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_editions_hold_only_changed_years_and_stay_readable(spark, tmp_path):
    root = str(tmp_path)
    rows = [("1", "A", "5", 2014, 1), ("2", "A", "7", 2014, 1), ("1", "A", "9", 2015, 1), ("3", "B", "4", 2016, 1)]
    assert editions.newest_edition(spark, root) == 0
    first = latest_versions(made_up_claims(spark, rows))
    assert editions.issue_edition(spark, first, root) == 1
    published = norm_rows(editions.read_edition(spark, root, 1).collect())
    assert sum(published.values()) == 4
    # 2014 is restated, and the only claim of 2016 can no longer be ranked.
    restated = made_up_claims(spark, [*rows, ("2", "A", "3", 2014, 2)]).where("source_file NOT LIKE '%2016%'")
    latest = latest_versions(restated)
    assert editions.issue_edition(spark, latest, root) == 2
    changes = editions.read_changes(spark, root, 2)
    assert {r.data_year for r in changes.collect()} == {"2014", "2016"}
    assert norm_rows(editions.read_edition(spark, root, 1).collect()) == published
    assert norm_rows(editions.read_edition(spark, root, 2).collect()) == norm_rows(editions.yearly_reports(latest).collect())
    assert {r.data_year for r in spark.read.parquet(f"{root}/reports/held_by=2").select(F.col("data_year").cast("string")).distinct().collect()} == {"2014"}
    assert editions.issue_edition(spark, latest, root) == 3
    assert editions.read_changes(spark, root, 3).count() == 0
    assert norm_rows(editions.read_edition(spark, root, 3).collect()) == norm_rows(editions.read_edition(spark, root, 2).collect())


def test_estimated_claim_counts_beat_the_mean(spark, sf_dir):
    raw = inputs.raw_claims(spark, sf_dir)
    estimates = imputation.estimate_missing_claim_counts(raw).cache()
    errors = imputation.estimate_errors(estimates, imputation.training_mean(raw)).first()
    assert errors.held_out > 1000 and errors.mean_error < 0.4 * errors.error_of_mean
    assert estimates.where("estimated IS NULL OR isnan(estimated) OR estimated < 0").count() == 0


def test_rows_without_any_measure_get_an_estimate(spark):
    rows = [(f"10000001{n % 10}0", "A", "7", 2014, 1) for n in range(20)] + [("1", "A", None, 2014, 1), ("2", "B", "x", 2014, 1)]
    claims = made_up_claims(spark, rows)
    found = {r.npi: r.estimated for r in imputation.estimate_missing_claim_counts(claims).where("role = 'missing'").collect()}
    assert set(found) == {"1", "2"} and all(abs(v - 7) < 0.01 for v in found.values())
    only_missing = imputation.estimate_missing_claim_counts(claims.where("npi IN ('1', '2')")).collect()
    assert [r.estimated for r in only_missing] == [None, None]


def test_an_edition_reads_its_claims_once(spark, small_dir, tmp_path):
    latest, read = latest_versions(inputs.raw_claims(spark, small_dir)), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    editions.issue_edition(spark, latest.mapInPandas(counted, latest.schema), str(tmp_path))
    assert read.value == latest.count()
