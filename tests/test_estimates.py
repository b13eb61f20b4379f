"""Approximate, sampled and learned results, checked against exact brute force."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, norm_rows
from pyspark.sql import functions as F

from rxlens.functions.columns import npi_problem, token_count
from rxlens.operators.aggregation import stage_side_table
from rxlens.functions.udfs import register_functions
from rxlens.plans import audits, inputs, jobs, prescribing


def test_approx_top_drugs_within_bounds(spark, sf_dir):
    claims = inputs.clean_claims(spark, sf_dir)
    exact = {r["drug_name"]: r["count"] for r in claims.groupBy("drug_name").count().collect()}
    n = sum(exact.values())
    got = {r["drug_name"]: r["est_rows"] for r in jobs.approx_top_drugs_job(spark, sf_dir).collect()}
    assert len(got) == min(20, len(exact))
    for drug, est in got.items():
        assert abs(est - exact[drug]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    for drug, count in exact.items():
        if count > twentieth + 0.002 * n:
            assert drug in got


def test_approx_cost_quantiles_rank_error(spark, sf_dir):
    claims = inputs.clean_claims(spark, sf_dir)
    base = claims.where(
        F.col("total_drug_cost").isNotNull() & ~F.isnan("total_drug_cost") & (F.col("tx_count") > 0)
    ).select("drug_name", (F.col("total_drug_cost") / F.col("tx_count")).alias("v"))
    values = base.toPandas().groupby("drug_name")["v"].apply(lambda s: sorted(s)).to_dict()
    for r in jobs.approx_cost_quantiles_job(spark, sf_dir).collect():
        vals = values[r["drug_name"]]
        assert r["n_rows"] == len(vals)
        tol = max(1, 0.01 * len(vals))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * len(vals)
            assert lo - tol <= target <= hi + tol


def test_approx_distinct_prescribers_within_bounds(spark, sf_dir):
    exact = jobs.city_report_job(spark, sf_dir)
    approx = jobs.approx_prescribers_per_city_job(spark, sf_dir)
    key = ["city", "state_name", "country_name", "population", "num_zips"]
    left = exact.withColumnRenamed("num_prescriber", "e").toPandas()
    right = approx.withColumnRenamed("num_prescriber", "a").toPandas()
    rows = list(left.merge(right, on=key).itertuples(index=False))
    assert len(rows) >= exact.count()
    close = sum(abs(r.a - r.e) <= 0.05 * r.e for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(abs(r.a - r.e) <= max(0.15 * r.e, 2) for r in rows)


def test_sample_by_state_bounds_and_repeatable(spark, sf_dir):
    claims = inputs.clean_claims(spark, sf_dir)
    s1 = jobs.sample_claims_by_state_job(spark, sf_dir)
    s2 = jobs.sample_claims_by_state_job(spark, sf_dir)
    assert norm_rows(map(tuple, s1.collect())) == norm_rows(map(tuple, s2.collect()))
    assert s1.exceptAll(claims).count() == 0
    sizes = {r["presc_state"]: r["count"] for r in claims.groupBy("presc_state").count().collect()}
    kept = {r["presc_state"]: r["count"] for r in s1.groupBy("presc_state").count().collect()}
    for state, n in sizes.items():
        k = kept.get(state, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_shared_identity_groups_match_closure(spark, sf_dir, duck):
    assert_same_rows(jobs.shared_identity_groups_job(spark, sf_dir), duck, prescribing.SHARED_IDENTITY_GROUPS_SQL)


def test_components_on_a_chain(spark):
    # A long path plus a separate pair: one component each, labelled by the minimum.
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y")], "src string, dst string")
    from rxlens.operators.graph import connected_components

    comps = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {v for k, v in comps.items() if k.startswith("n")} == {"n000"}
    assert comps["x"] == comps["y"] == "x"


def test_clusters_cover_every_prescriber(spark, sf_dir):
    clusters = jobs.prescriber_drug_clusters_job(spark, sf_dir)
    claims = inputs.clean_claims(spark, sf_dir)
    assert clusters.count() == claims.select("presc_id").distinct().count()
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") >= 8)).count() == 0


def test_specialties_are_predicted_from_drugs(spark, sf_dir):
    found = jobs.predict_specialty_job(spark, sf_dir)
    mix = inputs.drug_mix(spark, sf_dir)
    rows = {r.presc_id: r for r in found.collect()}
    assert len(rows) == found.count() == mix.select("presc_id").distinct().count()
    registered = {r[0]: r[1] for r in mix.groupBy("presc_id").agg(F.min("presc_description")).collect()}
    learned = {r.presc_description for r in rows.values() if r.role == "training"}
    for presc_id, r in rows.items():
        assert r.presc_description == registered[presc_id]
        role = "missing" if r.presc_description is None else "held_out" if presc_id // 10 % 5 == 0 else "training"
        assert r.role == role and (r.predicted is None if role == "training" else r.predicted in learned)
    scores = prescribing.specialty_accuracy(found).first()
    assert scores.held_out >= 100 and scores.accuracy > 0.75 > 0.2 > scores.commonest_accuracy
    held_out = [r for r in rows.values() if r.role == "held_out"]
    assert scores.accuracy == pytest.approx(sum(r.predicted == r.presc_description for r in held_out) / len(held_out))


def test_specialties_of_few_rows(spark):
    schema = "presc_id long, presc_description string, drug_name string, tx_count int"
    rows = [(11, "b", "x", 1), (11, "a", "x", 1), (12, "a", None, None), (21, None, "x", 1), (31, None, None, None), (51, "z", "y", 1)]
    found = {r.presc_id: tuple(r)[1:] for r in prescribing.predict_specialty(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        11: ("a", "training", None), 12: ("a", "training", None), 21: (None, "missing", "a"),
        31: (None, "missing", "a"), 51: ("z", "held_out", "a"),
    }
    no_drugs = spark.createDataFrame([(11, "a", None, 1), (21, None, None, 1)], schema)
    assert {r.predicted for r in prescribing.predict_specialty(no_drugs).collect()} == {None, "a"}
    no_training = spark.createDataFrame([(51, "a", "x", 1), (21, None, "x", 1)], schema)
    assert {r.predicted for r in prescribing.predict_specialty(no_training).collect()} == {None}
    assert prescribing.predict_specialty(no_training.limit(0)).count() == 0


def test_named_token_count_equals_builtin(spark):
    df = spark.createDataFrame([("a b",), ("",), ("a  b ",), (None,), ("x",)], "z string")
    register_functions(spark)
    rows = df.select(token_count("z").alias("a"), F.expr("token_count(z)").alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows] == [2, 1, 4, None, 1]


def test_number_rows_spreads_a_hot_group(spark):
    # Made-up rows: one group holds most of them.
    rows = [("hot", i % 97, f"r{i}") for i in range(3000)] + [("cold", i, f"c{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v int, t string")
    from rxlens.operators.ranking import number_rows

    out = number_rows(df, ["g"], ["v", "t"], num_partitions=6).toPandas()
    for g, part in out.groupby("g"):
        assert sorted(part["rn"]) == list(range(1, len(part) + 1))
        ordered = part.sort_values("rn")
        assert list(zip(ordered["v"], ordered["t"])) == sorted(zip(part["v"], part["t"]))


@pytest.mark.parametrize("threshold,join", [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")])
def test_side_tables_join_by_their_size(spark, threshold, join):
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, threshold)
    try:
        rows = spark.range(1000).withColumn("g", F.col("id") % 7)
        side = stage_side_table(rows.groupBy("g").count())
        joined = rows.join(side, "g")
        assert join in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 1000
    finally:
        spark.conf.set(key, previous)


def test_repaired_numbers_equal_brute_force(spark, sf_dir):
    raw = inputs.raw_claims(spark, sf_dir)
    first, last = "nppes_provider_first_name", "nppes_provider_last_org_name"
    rows = raw.select("npi", F.upper(F.trim(F.concat_ws(" ", first, last))), npi_problem("npi").isNull(), npi_problem(F.trim("npi")).isNull()).collect()
    names, right, counts = {}, {}, {}
    for npi, name, valid, trimmed_valid in rows:
        if npi is None:
            continue
        number = npi.strip(" ")
        names.setdefault(number, set()).update({name} - {""})
        right[number] = trimmed_valid
        if not valid:
            counts[npi] = counts.get(npi, 0) + 1
    by_name = {}
    for number, own in names.items():
        for name in own if right[number] else ():
            by_name.setdefault(name, set()).add(number)

    def repair(number):
        known = {k for name in names[number] for k in by_name.get(name, ())}
        near = [k for k in known if len(k) == len(number) and sum(a != b for a, b in zip(k, number, strict=True)) == 1]
        return number if right[number] else near[0] if len(near) == 1 else None

    found = [tuple(r) for r in jobs.repair_prescriber_numbers_job(spark, sf_dir).collect()]
    assert sorted(found) == sorted((npi, n, repair(npi.strip(" "))) for npi, n in counts.items())
    assert any(number and number != npi.strip(" ") for npi, _, number in found)


def test_restatements_group_no_column_that_is_not_summed(spark, small_dir):
    plan = audits.restatement_deltas(inputs.raw_claims(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("specialty_description" in line for line in grouped)
