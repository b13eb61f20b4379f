"""Current-state tables, the prescriber history, and places seen from the claims."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from conftest import assert_same_rows, duck_for
from pyspark.sql import functions as F

from rxlens.plans import current, inputs, publish
from rxlens.sources.schemas import RAW_CLAIMS_SCHEMA


def _folder() -> str:
    return tempfile.mkdtemp(prefix="current-") + "/table"


def _lists_as_tuples(df):
    return df.select(*[F.concat_ws(",", c).alias(c) if t.startswith("array") else c for c, t in df.dtypes])


def _claim(**values):
    # Made-up claim rows.
    return tuple(values.get(name) for name in RAW_CLAIMS_SCHEMA.names)


def test_batches_merge_in_any_order_and_replay(spark, sf_dir, duck):
    raw = inputs.raw_claims(spark, sf_dir)
    early = F.pmod(F.xxhash64("npi"), F.lit(3)) == 0
    parts = {"a": raw.where(early), "b": raw.where(~early | early.isNull())}
    tables = {}
    for order in ("ab", "bab"):
        tables[order] = _folder()
        for name in order:
            current.merge_claims(parts[name], tables[order], name)
        assert_same_rows(current.current_claims(spark, tables[order]), duck, publish.LATEST_VERSIONS_SQL)


def test_a_load_stores_rows_where_they_are(spark):
    first, second = dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2)
    file = {"drug_name": "A", "source_file": "partd_2014_a.csv"}
    rows = [
        _claim(npi="1", total_claim_count="5", received_at=first, **file),
        _claim(npi="1", total_claim_count="6", received_at=second, **file),
        _claim(npi="1", total_claim_count="6", received_at=second, **file),
        _claim(npi=None, received_at=second, **file),
        _claim(npi="1", received_at=None, **file),
    ]
    df, table = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), RAW_CLAIMS_SCHEMA), _folder()
    current.merge_claims(df, table, 0)
    # After a shuffle, one task would have stored all versions of the key.
    assert len(glob.glob(f"{table}/versions/batch=0/part-*")) == 3
    assert [(r.npi, r.total_claim_count) for r in current.current_claims(spark, table).collect()] == [("1", "6")]
    changed = current.withdraw_file(spark, table, "partd_2014_a.csv", _folder())
    assert [(r.change, r.total_claim_count) for r in changed.collect()] == [("removed", "6")]


def test_withdrawn_file_stays_out(spark):
    day = lambda n: dt.datetime(2015, 1, n)
    rows = [
        _claim(npi="1", drug_name="A", total_claim_count="5", source_file="partd_2014_a.csv", received_at=day(1)),
        _claim(npi="1", drug_name="A", total_claim_count="6", source_file="partd_2014_b.csv", received_at=day(2)),
        _claim(npi="2", drug_name="A", total_claim_count="7", source_file="partd_2014_b.csv", received_at=day(2)),
    ]
    df, table = spark.createDataFrame(rows, RAW_CLAIMS_SCHEMA), _folder()
    current.merge_claims(df, table, 0)
    changed = current.withdraw_file(spark, table, "partd_2014_b.csv", _folder())
    assert {(r.change, r.npi, r.total_claim_count) for r in changed.collect()} == {
        ("removed", "1", "6"), ("removed", "2", "7"), ("restored", "1", "5")
    }
    assert current.withdraw_file(spark, table, "partd_2014_b.csv", _folder()).count() == 0
    current.merge_claims(df, table, 1)
    assert [(r.npi, r.total_claim_count) for r in current.current_claims(spark, table).collect()] == [("1", "5")]


def test_history_takes_late_rows(spark, sf_dir, duck):
    raw, table = inputs.raw_claims(spark, sf_dir), _folder()
    late = F.pmod(F.xxhash64("received_at"), F.lit(2)) == 0
    current.extend_history(raw.where(~late), table, 0)
    current.extend_history(raw.where(late), table, 1)
    assert_same_rows(current.prescriber_history(spark, table), duck, current.PRESCRIBER_HISTORY_SQL)


def test_year_is_replaced_alone(spark, small_dir):
    root = _folder()
    latest = publish.latest_versions(inputs.raw_claims(spark, small_dir)).cache()
    cities = inputs.clean_cities(spark, small_dir)
    years = sorted(r[0] for r in latest.select("data_year").distinct().collect())
    for year in years:
        publish.publish_year(cities, latest, year, root)
    before = {r[0]: r[1] for r in spark.read.parquet(f"{root}/city_report").groupBy("data_year").count().collect()}
    publish.publish_year(cities, latest.limit(0), years[0], root)
    after = {r[0]: r[1] for r in spark.read.parquet(f"{root}/city_report").groupBy("data_year").count().collect()}
    before.pop(int(years[0]))
    assert after == before and len(before) == len(years) - 1
    latest.unpersist()


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_compared_rows_count_copies(spark):
    report = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "t string, n int")
    held = spark.createDataFrame([(1, "a"), (2, ""), (3, "b"), (3, "b")], "n int, t string")
    assert tuple(publish.compare_rows(report, held).first()) == (3, 4, 1, 2)
    assert tuple(publish.compare_rows(report.limit(0), held.limit(0)).first()) == (0, 0, 0, 0)
