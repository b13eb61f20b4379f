"""Readers: CSV as text or with inferred types, and mixed-format landing folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.plans.ingest import ingest_mixed_claims, store_ingest
from rxlens.sources.files import LANDED_CSV_OPTIONS, scan_csv, scan_csv_inferred, scan_folder, scan_parquet
from rxlens.sources.schemas import CLEAN_CLAIMS_SCHEMA, RAW_CLAIMS_SCHEMA


def _one_csv(spark, df, options=None) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    df.coalesce(1).write.mode("overwrite").options(**(options or {"header": "true"})).csv(folder + "/out")
    return folder + "/out"


def test_csv_reads_text_by_default_and_infers_on_request(spark):
    path = _one_csv(spark, spark.createDataFrame([("007", "1.5", "x")], "id string, v string, t string"))
    text = scan_csv(spark, path)
    assert text.first()["id"] == "007"
    assert all(t == "string" for _, t in text.dtypes)
    typed = scan_csv_inferred(spark, path)
    assert dict(typed.dtypes)["id"] == "int" and typed.first()["id"] == 7
    assert dict(typed.dtypes)["v"] == "double"


def test_folder_unions_csv_and_parquet_by_name(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    folder = tempfile.mkdtemp(prefix="mixed-")
    csv_dir = _one_csv(spark, spark.createDataFrame([("1", "x")], schema), LANDED_CSV_OPTIONS)
    part = [f for f in os.listdir(csv_dir) if f.endswith(".csv")][0]
    os.replace(os.path.join(csv_dir, part), os.path.join(folder, "first.csv"))
    pq = tempfile.mkdtemp(prefix="pq-")
    spark.createDataFrame([("y", "2", "extra")], "b string, a string, c string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(pq + "/out")
    part = [f for f in os.listdir(pq + "/out") if f.endswith(".parquet")][0]
    os.replace(os.path.join(pq, "out", part), os.path.join(folder, "second.parquet"))
    open(os.path.join(folder, "_SUCCESS"), "w").close()
    got = sorted(map(tuple, scan_folder(spark, folder, schema).collect()))
    assert got == [("1", "x"), ("2", "y")]


def test_landed_csv_keeps_empty_text_apart_from_null(spark):
    # Made-up landed row with an empty value, a null and padded text.
    df = spark.createDataFrame([("", None, " x ")], "a string, b string, c string")
    path = _one_csv(spark, df, LANDED_CSV_OPTIONS)
    back = scan_folder(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in "abc"]))
    assert back.collect()[0] == ("", None, " x ")


def test_parquet_scan_prunes_columns(spark, sf_dir):
    df = scan_parquet(spark, f"{sf_dir}/us_places.parquet").where(F.col("state_id") == "CA").select("city")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<city:string,state_id:string>" in plan
    assert "PushedFilters: [IsNotNull(state_id), EqualTo(state_id,CA)]" in plan


def test_sub_folders_are_read(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([(1, "a")], "id int, t string").write.parquet(folder + "/one.parquet")
    spark.createDataFrame([("b", 2)], "t string, id int").write.parquet(folder + "/2014/staged")
    spark.createDataFrame([(3, "c")], "id int, t string").write.option("header", True).csv(folder + "/2015/csv")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("t", T.StringType())])
    assert {tuple(r) for r in scan_folder(spark, folder, schema).collect()} == {(1, "a"), (2, "b"), (3, "c")}


def test_column_missing_from_one_parquet_file_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([(1, "a")], "id int, t string").write.parquet(folder + "/one.parquet")
    spark.createDataFrame([(2,)], "id int").write.parquet(folder + "/two.parquet")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("t", T.StringType())])
    with pytest.raises(ValueError, match="required columns missing"):
        scan_folder(spark, folder, schema)
    assert {tuple(r) for r in scan_folder(spark, folder).select("id", "t").collect()} == {(1, "a"), (2, None)}


def test_quoted_line_break_never_splits_a_row_silently(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(folder + "/one.csv", "w") as f:
        f.write('a,b\n1,"two\nlines"\n3,x\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_folder(spark, folder, schema).select("b").collect()
    rows = scan_folder(spark, folder, schema, multi_line=True).collect()
    assert {tuple(r) for r in rows} == {("1", "two\nlines"), ("3", "x")}


def test_ingest_stores_rows_and_their_count(spark, small_dir):
    target = tempfile.mkdtemp(prefix="ingest-") + "/claims"
    rows = store_ingest(spark, f"{small_dir}/partd_prescriber_drug.parquet", target)
    assert spark.read.parquet(target + "/row_count").first()["row_count"] == rows.count() > 0


def test_raw_and_staged_claims_of_one_folder(spark):
    # Made-up claims: one landed as text, one staged with types.
    folder, target = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-") + "/claims"
    raw = {"npi": "1", "drug_name": "A", "total_claim_count": "7"}
    spark.createDataFrame([tuple(raw.get(c) for c in RAW_CLAIMS_SCHEMA.names)], RAW_CLAIMS_SCHEMA).write.parquet(folder + "/raw")
    staged = {"presc_id": "2", "drug_name": "B", "tx_count": None}
    row = tuple(staged.get(c) for c in CLEAN_CLAIMS_SCHEMA.names)
    typed = spark.createDataFrame([row], CLEAN_CLAIMS_SCHEMA).withColumn("presc_id", F.col("presc_id").cast("long"))
    typed.withColumn("first_name", F.lit("x")).write.parquet(folder + "/2014/staged")
    rows = ingest_mixed_claims(spark, folder, target).select("presc_id", "tx_count", "origin").collect()
    assert {tuple(r) for r in rows} == {("1", 7, "raw"), ("2", 7, "staged")}
    assert {tuple(r) for r in spark.read.parquet(target + "/row_count").collect()} == {("raw", 1), ("staged", 1)}
    spark.createDataFrame([(1,)], "other int").write.parquet(folder + "/unknown")
    with pytest.raises(ValueError, match="none of the known layouts"):
        ingest_mixed_claims(spark, folder, target)
