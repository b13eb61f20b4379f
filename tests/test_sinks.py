"""Round trips through every sink, and the ingest of landing folders."""

from __future__ import annotations

import bz2
import datetime as dt
import os
import tempfile
import uuid

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from rxlens.plans import jobs, presets, publish
from rxlens.sources.files import list_data_files, scan_folder
from rxlens.sources.schemas import RAW_CLAIMS_SCHEMA

RUN = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_and_json_round_trips(spark, sf_dir, duck):
    assert_same_rows(jobs.archive_claims_json_job(spark, sf_dir), duck, presets.CLEAN_CLAIMS_SQL)
    staged = jobs.stage_clean_claims_csv_job(spark, sf_dir)
    # CSV may turn '' into null; compare with that allowance.
    want = duck.sql(
        "SELECT * REPLACE (nullif(presc_full_name, '') AS presc_full_name, nullif(presc_city, '') AS presc_city) "
        "FROM (" + presets.CLEAN_CLAIMS_SQL + ")"
    )
    got = staged.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in staged.dtypes]
    )
    from conftest import norm_rows

    assert norm_rows(map(tuple, got.collect())) == norm_rows(want.fetchall())


def test_all_rows_carry_one_run_time(spark, sf_dir):
    stamped = jobs.stamp_run_time_job(spark, sf_dir).repartition(5)
    times = {r.run_ts for _ in range(2) for r in stamped.select("run_ts").distinct().collect()}
    assert len(times) == 1 and times.pop().microsecond == 0


def test_merge_by_key(spark):
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    new = spark.createDataFrame([("a", 9), (None, 8), ("c", 7)], "k string, v int")
    merged = publish.merge_by_key(old, new, ["k"])
    assert _rows(merged) == _rows(spark.createDataFrame([("a", 9), ("b", 3), (None, 8), ("c", 7)], "k string, v int"))
    assert _rows(publish.merge_by_key(merged, new, ["k"])) == _rows(merged)


def test_latest_versions_matches_sql_and_is_idempotent(spark, sf_dir, duck):
    latest = jobs.upsert_latest_claims_job(spark, sf_dir)
    assert_same_rows(latest, duck, publish.LATEST_VERSIONS_SQL)
    again = publish.latest_versions(latest.unionByName(latest))
    assert again.count() == latest.count()


def test_yearly_drug_cost_change(spark, sf_dir, duck):
    assert_same_rows(jobs.yearly_drug_cost_change_job(spark, sf_dir), duck, publish.YEARLY_DRUG_COST_CHANGE_SQL)


def test_prescriber_moves(spark, sf_dir, duck):
    assert_same_rows(jobs.prescriber_state_moves_job(spark, sf_dir), duck, publish.PRESCRIBER_MOVES_SQL)


def _landing(spark, tmp, files):
    for name, df in files.items():
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(tmp, "staging", name))
        part = [f for f in os.listdir(os.path.join(tmp, "staging", name)) if f.endswith(".csv")][0]
        os.replace(os.path.join(tmp, "staging", name, part), os.path.join(tmp, "land", name))


def test_folder_reads_every_csv_by_header_name(spark):
    tmp = tempfile.mkdtemp(prefix="land-")
    os.makedirs(os.path.join(tmp, "land"))
    cols = [f.name for f in RAW_CLAIMS_SCHEMA.fields]
    row = {c: f"{c}-v" for c in cols}
    row["received_at"] = "2019-01-02 03:04:05.123456"
    a = spark.createDataFrame([tuple(row[c] for c in cols)], cols)
    b = a.select(*reversed(cols)).withColumn("extra", F.lit("x"))
    _landing(spark, tmp, {"a.csv": a, "b.csv": b})
    open(os.path.join(tmp, "land", "_SUCCESS"), "w").close()
    assert set(list_data_files(spark, os.path.join(tmp, "land"))) == {"csv"}
    got = scan_folder(spark, os.path.join(tmp, "land"), RAW_CLAIMS_SCHEMA)
    assert got.columns == cols
    rows = got.collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["npi"] == "npi-v"


def test_folder_errors(spark):
    empty = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(ValueError):
        scan_folder(spark, empty)
    odd = tempfile.mkdtemp(prefix="odd-")
    open(os.path.join(odd, "notes.xyz"), "w").close()
    with pytest.raises(ValueError):
        scan_folder(spark, odd)


def test_missing_required_column_is_an_error(spark):
    tmp = tempfile.mkdtemp(prefix="land-")
    os.makedirs(os.path.join(tmp, "land"))
    _landing(spark, tmp, {"a.csv": spark.createDataFrame([("1",)], "npi string")})
    with pytest.raises(ValueError):
        scan_folder(spark, os.path.join(tmp, "land"), RAW_CLAIMS_SCHEMA)


def test_ingest_counts_rows(spark, sf_dir, duck):
    from rxlens.plans.ingest import ingest_folder

    df, obs = ingest_folder(spark, f"{sf_dir}/partd_prescriber_drug.parquet", RAW_CLAIMS_SCHEMA)
    n = df.write.format("noop").mode("overwrite").save()
    assert obs.get["row_count"] == duck.sql("SELECT count(*) FROM partd_prescriber_drug").fetchall()[0][0]
    assert n is None
