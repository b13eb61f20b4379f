"""Properties: parsers against an independent Python reading, and plan invariants."""

from __future__ import annotations

import math

from conftest import norm_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxlens.functions import columns as C
from rxlens.operators.ranking import number_rows, rank_by_value
from rxlens.plans import inputs, presets

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def py_parse_int(text):
    """Plain-Python reading of integer text, written without regular expressions."""
    if text is None:
        return None
    body = text.strip(" ")
    if body != text.lstrip(" ").rstrip(" ") or any(ch != " " for ch in text if ch.isspace()):
        return None
    sign = ""
    if body[:1] in "+-" and body:
        sign, body = body[0], body[1:]
    whole, dot, frac = body.partition(".")
    if not all(ch in "0123456789" for ch in whole + frac):
        return None
    if not whole:
        return 0 if dot and frac else None
    value = int(sign + whole)
    return value if INT_MIN <= value <= INT_MAX else None


def py_parse_decimal(text):
    if text is None:
        return None
    body = text.strip(" ")
    if body.lower() == "nan":
        return "nan"
    sign = body[:1] if body[:1] in "+-" else ""
    rest = body[len(sign):]
    whole, dot, frac = rest.partition(".")
    digits_ok = all(ch in "0123456789" for ch in whole + frac)
    if not digits_ok or not (whole or frac) or (dot and not whole and not frac):
        return None
    return float(sign + (whole or "0") + "." + (frac or "0"))


pieces = st.sampled_from(["", " ", "  ", "+", "-", ".", "0", "7", "12", "99999999999", "5", "a", ",", "e", "NaN", "$"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_agree_with_python_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(C.parse_int("v"), C.parse_decimal("v")).collect()
    for v, (got_int, got_dec) in zip(values, rows):
        assert got_int == py_parse_int(v), v
        want = py_parse_decimal(v)
        if want == "nan":
            assert got_dec is not None and math.isnan(got_dec), v
        else:
            assert got_dec == want, v


def test_reports_do_not_depend_on_partitioning(spark, sf_dir):
    cities = inputs.clean_cities(spark, sf_dir)
    claims = inputs.clean_claims(spark, sf_dir)
    shuffled = claims.repartition(11, "drug_name")
    for build in (lambda c: presets.city_report(cities, c), presets.prescriber_report):
        assert norm_rows(map(tuple, build(claims).collect())) == norm_rows(map(tuple, build(shuffled).collect()))


def test_dense_rank_le_rank_le_row_number(spark, sf_dir):
    claims = inputs.clean_claims(spark, sf_dir).select("presc_state", "tx_count", "presc_id", "drug_name", "presc_full_name")
    dense = rank_by_value(claims, ["presc_state"], "tx_count", method="dense", rank_col="d")
    both = rank_by_value(dense, ["presc_state"], "tx_count", method="rank", rank_col="r")
    numbered = number_rows(both, ["presc_state"], ["tx_count", "presc_id", "drug_name", "presc_full_name"], rank_col="n")
    assert numbered.where((F.col("d") > F.col("r")) | (F.col("r") > F.col("n"))).count() == 0
    w = Window.partitionBy("presc_state").orderBy(F.col("tx_count").asc_nulls_first())
    check = numbered.withColumn("d2", F.dense_rank().over(w)).withColumn("r2", F.rank().over(w))
    assert check.where((F.col("d") != F.col("d2")) | (F.col("r") != F.col("r2"))).count() == 0


def test_dedupe_is_idempotent_and_fill_keeps_parsed_counts(spark, sf_dir):
    raw = inputs.raw_claims(spark, sf_dir)
    clean = presets.clean_claims(raw)
    once = clean.dropDuplicates()
    assert once.dropDuplicates().count() == once.count()
    parsed = presets.parse_claim_rows(raw)
    filled = parsed.select(F.coalesce("tx_count", F.lit(-1)).alias("t"))
    kept = parsed.where(F.col("tx_count").isNotNull()).count()
    assert clean.where(F.col("tx_count").isNotNull()).count() >= kept
    assert filled.where(F.col("t") >= 0).count() >= kept
