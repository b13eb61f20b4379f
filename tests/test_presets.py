"""Clean tables and both reports against plain SQL on an independent engine."""

from __future__ import annotations

from conftest import assert_same_rows
from pyspark.sql import functions as F

from rxlens.plans import inputs, presets


def test_clean_cities(spark, sf_dir, duck):
    assert_same_rows(inputs.clean_cities(spark, sf_dir), duck, presets.CLEAN_CITIES_SQL)


def test_clean_claims(spark, sf_dir, duck):
    assert_same_rows(inputs.clean_claims(spark, sf_dir), duck, presets.CLEAN_CLAIMS_SQL)


def test_city_report(spark, sf_dir, duck):
    df = presets.city_report(inputs.clean_cities(spark, sf_dir), inputs.clean_claims(spark, sf_dir))
    assert_same_rows(df, duck, presets.CITY_REPORT_SQL)


def test_prescriber_report(spark, sf_dir, duck):
    df = presets.prescriber_report(inputs.clean_claims(spark, sf_dir))
    assert_same_rows(df, duck, presets.PRESCRIBER_REPORT_SQL)


def test_prescriber_report_never_shuffles_claim_rows(spark, sf_dir):
    df = presets.prescriber_report(inputs.clean_claims(spark, sf_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The ranked (state, count) table is materialised and broadcast; the claim
    # rows go straight from the scan into the join, with no exchange.
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "Window" not in plan  # ranked and stored before, and only read here


def test_city_report_prunes_columns(spark, sf_dir):
    df = presets.city_report(inputs.clean_cities(spark, sf_dir), inputs.clean_claims(spark, sf_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "nppes_provider_city" in line]
    assert scans and all("total_drug_cost" not in s for s in scans)


def _edge_frames(spark):
    # Hand-made places and claim rows covering the awkward cases.
    places = spark.createDataFrame(
        [
            (1, "Alton", "AA", "Aland", "North", 100, "001 002 003"),
            (2, "Alton", "AA", "Aland", "South", 50, "004  005 "),
            (3, "Bree", "AA", "Aland", "East", 20, None),
            (4, "Cork", "AA", "Aland", "West", 10, ""),
            (5, "Dale", "AA", "Aland", "West", 5, "006"),
            (6, "Alton", "BB", "Bland", "Mid", 70, "007"),
        ],
        "place_id bigint, city string, state_id string, state_name string, county_name string, population int, zips string",
    )
    cols = (
        "npi string, nppes_provider_last_org_name string, nppes_provider_first_name string, "
        "nppes_provider_city string, nppes_provider_state string, specialty_description string, "
        "drug_name string, total_claim_count string, total_day_supply string, total_drug_cost string, "
        "years_of_exp string"
    )
    claims = spark.createDataFrame(
        [
            ("1", "ASH", "AL", "ALTON", "AA", "GP", "D1", "10", "30", "1.5", "=20"),
            ("1", "ASH", "AL", "ALTON", "AA", "GP", "D1", "10", "30", "1.5", "=20"),
            ("1", "ASH", "AL", "ALTON", "AA", "GP", "D2", "11", "60", "2.5", "=20"),
            ("2", "BAY", None, "ALTON", "AA", "GP", "D1", "12.9", "30", "x", "= 50.9"),
            ("3", None, None, "BREE", "AA", "GP", "D1", None, "90", "NaN", "35"),
            ("4", "DOE", "DI", "Alton", "AA", "GP", "D1", "40", "30", "4.0", "=30"),
            ("5", "ELM", "ED", "CORK", "AA", "GP", "D1", "50", "30", "5.0", "=30"),
            ("6", "FOX", "FI", "ALTON", "BB", "GP", "D1", "1", "30", "6.0", "=19"),
            ("7", "GUM", "GO", "ALTON", "BB", "GP", "D1", "2", "30", "7.0", "=51"),
            ("8", "HAY", "HU", "ALTON", None, "GP", "D1", "5", "30", "8.0", "=25"),
            (None, "IVY", "IO", "ALTON", "AA", "GP", "D1", "900", "30", "9.0", "=25"),
            ("9", "JAY", "JO", "ALTON", "AA", "GP", None, "900", "30", "9.0", "=25"),
            ("10", "KOA", "KY", "BREE", "AA", "GP", "D1", "n/a", "30", "1.0", "==25"),
        ],
        cols,
    )
    return places, claims


def test_edge_city_report(spark):
    places, claims = _edge_frames(spark)
    clean = presets.clean_claims(claims)
    assert clean.count() == 11
    assert clean.distinct().count() == 10
    filled = {r.presc_id: r.tx_count for r in clean.where(F.col("presc_id").isin("3", "10")).collect()}
    assert filled == {"3": 15, "10": 15}
    got = sorted(tuple(r) for r in presets.city_report(presets.clean_cities(places), clean).collect())
    assert got == sorted(
        [
            ("ALTON", "ALAND", "NORTH", 100, 3, 2),
            ("ALTON", "ALAND", "SOUTH", 50, 4, 2),
            ("BREE", "ALAND", "EAST", 20, -1, 2),
            ("CORK", "ALAND", "WEST", 10, 1, 1),
            ("ALTON", "BLAND", "MID", 70, 1, 2),
        ]
    )


def test_edge_prescriber_report(spark):
    _, claims = _edge_frames(spark)
    got = sorted(
        (tuple(r) for r in presets.prescriber_report(presets.clean_claims(claims)).collect()),
        key=lambda r: (r[2] or "", r[7], r[0]),
    )
    assert got == sorted(
        [
            ("1", "AL ASH", "AA", 10, 20, 30, "USA", 1),
            ("1", "AL ASH", "AA", 10, 20, 30, "USA", 1),
            ("1", "AL ASH", "AA", 11, 20, 60, "USA", 2),
            ("2", "BAY", "AA", 12, 50, 30, "USA", 3),
            ("3", "", "AA", 15, 35, 90, "USA", 4),
            ("4", "DI DOE", "AA", 40, 30, 30, "USA", 5),
            ("8", "HU HAY", None, 5, 25, 30, "USA", 1),
        ],
        key=lambda r: (r[2] or "", r[7], r[0]),
    )


def test_no_parsable_count_leaves_nulls(spark):
    _, claims = _edge_frames(spark)
    none_parse = claims.withColumn("total_claim_count", F.lit("n/a"))
    assert presets.clean_claims(none_parse).where(F.col("tx_count").isNotNull()).count() == 0
    assert presets.clean_claims(claims.limit(0)).count() == 0


def test_results_do_not_depend_on_ansi_mode(spark, sf_dir, duck):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(inputs.clean_claims(spark, sf_dir), duck, presets.CLEAN_CLAIMS_SQL)
        df = presets.prescriber_report(inputs.clean_claims(spark, sf_dir))
        assert_same_rows(df, duck, presets.PRESCRIBER_REPORT_SQL)
        places, claims = _edge_frames(spark)
        assert presets.city_report(presets.clean_cities(places), presets.clean_claims(claims)).count() == 5
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_reports_run_without_python_or_global_sort(spark, sf_dir):
    cities, claims = inputs.clean_cities(spark, sf_dir), inputs.clean_claims(spark, sf_dir)
    for df in (presets.city_report(cities, claims), presets.prescriber_report(claims)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
        assert "rangepartitioning" not in plan
