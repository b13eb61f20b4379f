"""Batches of the claims stream."""

import os

import pytest

from conftest import norm_rows
from rxlens.plans import inputs
from rxlens.sources.files import LANDED_CSV_OPTIONS
from rxlens.streaming import claims


@pytest.mark.parametrize(("options", "batches"), [({}, 1), ({"max_bytes_per_trigger": 1}, 6)])
def test_small_files_share_a_batch(spark, small_dir, tmp_path, options, batches):
    rows = inputs.raw_claims(spark, small_dir)
    rows.repartition(6).write.options(**LANDED_CSV_OPTIONS).csv(f"{tmp_path}/landing")
    stream = claims.read_claims_stream(spark, f"{tmp_path}/landing", **options)
    claims.ingest_claims(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert len([n for n in os.listdir(tmp_path / "checkpoint" / "commits") if n.isdigit()]) == batches
    assert norm_rows(spark.read.parquet(f"{tmp_path}/table").collect()) == norm_rows(rows.collect())


def test_state_has_few_partitions_whatever_the_session_shuffles_into(spark, small_dir, tmp_path):
    inputs.raw_claims(spark, small_dir).write.options(**LANDED_CSV_OPTIONS).csv(f"{tmp_path}/landing")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "90")
    try:
        for run in (claims.state_claim_counts, claims.dedupe_claims):
            folder = f"{tmp_path}/{run.__name__}"
            run(claims.read_claims_stream(spark, f"{tmp_path}/landing"), f"{folder}/table", f"{folder}/checkpoint")
            parts = [n for n in os.listdir(f"{folder}/checkpoint/state/0") if n.isdigit()]
            assert len(parts) == claims.STATE_PARTITIONS
        assert spark.conf.get(key) == "90"
    finally:
        spark.conf.set(key, before)


def test_dedupe_keeps_its_state_on_disk_across_a_restart(spark, small_dir, tmp_path):
    rows = inputs.raw_claims(spark, small_dir)
    for _ in range(2):  # the same rows land again before the second start
        rows.write.mode("append").options(**LANDED_CSV_OPTIONS).csv(f"{tmp_path}/landing")
        query = claims.dedupe_claims(claims.read_claims_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert norm_rows(spark.read.parquet(f"{tmp_path}/table").collect()) == norm_rows(rows.distinct().collect())
