"""Audits of the landed claim rows: files, late arrivals, invalid numbers, bad values.

These read the raw text rows, so they see exactly what the cleaning step will
drop or repair.  Per-file figures come from a grouped aggregate joined back to
the rows, never from a window per file: one landed file may hold a large share
of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions import columns as C
from rxlens.operators.aggregation import stage_side_table
from rxlens.plans.presets import (
    BARE_FRACTION_SQL,
    CLEAN_TABLES_SQL,
    INT_PATTERN_SQL,
    claim_count_fill,
    parse_claim_rows,
)

_L = T.LongType()
LATE_AFTER_HOURS = 24

# Raw fields that the cleaning step parses, with the parse each one gets.
PARSED_FIELDS = {
    "total_claim_count": C.parse_int,
    "total_day_supply": C.parse_int,
    "total_drug_cost": C.parse_decimal,
    "years_of_exp": C.parse_experience,
}


def _with_file_latest(raw: DataFrame) -> DataFrame:
    latest = stage_side_table(raw.groupBy("source_file").agg(F.max("received_at").alias("__file_latest")))
    return raw.join(latest, raw["source_file"].eqNullSafe(latest["source_file"]), "inner").drop(
        latest["source_file"]
    )


def _is_late(hours: int = LATE_AFTER_HOURS):
    return F.unix_micros("received_at") < F.unix_micros("__file_latest") - F.lit(hours * 3_600_000_000)


def late_row_report(raw: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Rows received more than ``hours`` before the latest row of their file."""
    rows = _with_file_latest(raw.select("source_file", "npi", "drug_name", "received_at"))
    return rows.where(_is_late(hours)).select(
        "source_file",
        "npi",
        "drug_name",
        "received_at",
        C.hours_between("__file_latest", "received_at").alias("lateness_hours"),
    )


def file_ingest_audit(raw: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per landed file: rows, kept rows, unparsable claim counts, late rows, arrival span."""
    rows = _with_file_latest(
        raw.select("source_file", "npi", "drug_name", "total_claim_count", "received_at")
    )
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast(_L).alias("row_count"),
        F.count_if(F.col("npi").isNotNull() & F.col("drug_name").isNotNull()).cast(_L).alias("kept_rows"),
        F.count_if(C.unparsable("total_claim_count", C.parse_int("total_claim_count")))
        .cast(_L)
        .alias("bad_claim_counts"),
        F.count_if(_is_late(hours)).cast(_L).alias("late_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def invalid_npi_rows(raw: DataFrame) -> DataFrame:
    """Rows whose prescriber number is missing, not ten digits, or fails its check digit."""
    return (
        raw.select("npi", "drug_name", "source_file", "received_at", C.npi_problem("npi").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def unparsable_values(raw: DataFrame) -> DataFrame:
    """One row per (raw row, field) whose value is present but fails its parse."""
    failures = F.array(
        *[
            F.when(C.unparsable(name, parse(name)), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
            for name, parse in PARSED_FIELDS.items()
        ]
    )
    return (
        raw.select("npi", "drug_name", "source_file", "received_at", F.filter(failures, lambda s: s.isNotNull()).alias("__f"))
        .where(F.size("__f") > 0)
        .select("npi", "drug_name", "source_file", "received_at", F.inline("__f"))
    )


def split_unparsable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine rows, rows passed on): rows with any failing field are set aside.

    The quarantine table has one row per failing value; the passed rows are the
    raw rows, unchanged, that have none.
    """
    any_bad = None
    for name, parse in PARSED_FIELDS.items():
        term = C.unparsable(name, parse(name))
        any_bad = term if any_bad is None else any_bad | term
    return unparsable_values(raw), raw.where(~any_bad)


def experience_parse_audit(raw: DataFrame) -> DataFrame:
    """How raw experience values fare: 'missing', 'parsed' or 'unparsable'."""
    parsed = C.parse_experience("years_of_exp")
    outcome = (
        F.when(F.col("years_of_exp").isNull(), F.lit("missing"))
        .when(parsed.isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("unparsable"))
    )
    return raw.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).cast(_L).alias("row_count"),
        F.count_if(parsed.between(20, 50)).cast(_L).alias("in_range_rows"),
    )


def ge65_suppression_by_state(raw: DataFrame) -> DataFrame:
    """Per raw state text, how often the 65-and-over totals are suppressed."""
    flagged = ["*", "#"]
    return (
        raw.groupBy(F.col("nppes_provider_state").alias("state"))
        .agg(
            F.count(F.lit(1)).cast(_L).alias("row_count"),
            F.count_if(F.col("ge65_suppress_flag").isin(flagged)).cast(_L).alias("suppressed_rows"),
            F.count_if(F.col("bene_count_ge65_suppress_flag").isin(flagged)).cast(_L).alias("bene_suppressed_rows"),
        )
        .withColumn("suppressed_share", F.col("suppressed_rows") / F.col("row_count"))
    )


def generic_share_by_state(raw: DataFrame) -> DataFrame:
    """Per state, the share of (filled) claims written for generic drugs.

    A row is generic when its drug name equals its generic name exactly.  The
    claim counts are the clean ones, filled with the same mean as the clean
    table, so the generic name is carried alongside the parse.
    """
    kept = raw.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull())
    fill = claim_count_fill(parse_claim_rows(raw)).select("fill_value").scalar()
    rows = kept.select(
        F.col("nppes_provider_state").alias("presc_state"),
        F.coalesce(C.parse_int("total_claim_count"), fill).alias("tx_count"),
        (F.col("drug_name") == F.col("generic_name")).alias("__generic"),
    )
    generic = F.coalesce(F.col("__generic"), F.lit(False))
    return (
        rows.groupBy("presc_state")
        .agg(
            F.count(F.lit(1)).cast(_L).alias("claim_rows"),
            F.count_if(generic).cast(_L).alias("generic_rows"),
            F.sum("tx_count").cast(_L).alias("total_claims"),
            F.sum(F.when(generic, F.col("tx_count"))).cast(_L).alias("generic_claims"),
        )
        .withColumn(
            "generic_claim_share",
            F.when(F.col("total_claims").isNull() | (F.col("total_claims") == 0), F.lit(None)).otherwise(
                F.coalesce(F.col("generic_claims"), F.lit(0)) / F.col("total_claims")
            ),
        )
    )


# ---------------------------------------------------------------------------
# The same results in SQL.

_LATEST_SQL = """
WITH latest AS (SELECT source_file AS f, max(received_at) AS file_latest FROM partd_prescriber_drug GROUP BY 1),
rows AS (SELECT r.*, file_latest FROM partd_prescriber_drug r JOIN latest ON r.source_file = latest.f)
"""

LATE_ROW_REPORT_SQL = _LATEST_SQL + """
SELECT source_file, npi, drug_name, received_at,
       (epoch_us(file_latest) - epoch_us(received_at)) / 3600000000.0 AS lateness_hours
FROM rows WHERE epoch_us(received_at) < epoch_us(file_latest) - 86400000000
"""

_CLAIM_INT_SQL = (
    f"CASE WHEN regexp_matches(total_claim_count, {BARE_FRACTION_SQL}) THEN 0 "
    f"ELSE TRY_CAST(regexp_extract(total_claim_count, {INT_PATTERN_SQL}, 1) AS INTEGER) END"
)

FILE_INGEST_AUDIT_SQL = _LATEST_SQL + f"""
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE npi IS NOT NULL AND drug_name IS NOT NULL) AS kept_rows,
       count(*) FILTER (WHERE total_claim_count IS NOT NULL AND ({_CLAIM_INT_SQL}) IS NULL) AS bad_claim_counts,
       count(*) FILTER (WHERE epoch_us(received_at) < epoch_us(file_latest) - 86400000000) AS late_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM rows GROUP BY source_file
"""

INVALID_NPI_ROWS_SQL = """
WITH d AS (
  SELECT npi, drug_name, source_file, received_at,
         CASE WHEN npi IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(npi, '[0-9]{10}') THEN 'format' END AS fmt
  FROM partd_prescriber_drug),
s AS (
  SELECT *, CASE WHEN fmt IS NULL THEN 24 + list_sum(list_transform(range(10), lambda i:
              CASE WHEN i % 2 = 0 THEN (CASE WHEN CAST(substr(npi, i + 1, 1) AS INTEGER) * 2 > 9
                                            THEN CAST(substr(npi, i + 1, 1) AS INTEGER) * 2 - 9
                                            ELSE CAST(substr(npi, i + 1, 1) AS INTEGER) * 2 END)
                   ELSE CAST(substr(npi, i + 1, 1) AS INTEGER) END)) END AS digit_sum
  FROM d)
SELECT npi, drug_name, source_file, received_at,
       coalesce(fmt, CASE WHEN digit_sum % 10 <> 0 THEN 'check_digit' END) AS reason
FROM s WHERE fmt IS NOT NULL OR digit_sum % 10 <> 0
"""

_EXP_TEXT_SQL = "regexp_replace(years_of_exp, '^=', '')"
_EXP_INT_SQL = (
    f"CASE WHEN regexp_matches({_EXP_TEXT_SQL}, {BARE_FRACTION_SQL}) THEN 0 "
    f"ELSE TRY_CAST(regexp_extract({_EXP_TEXT_SQL}, {INT_PATTERN_SQL}, 1) AS INTEGER) END"
)

EXPERIENCE_PARSE_AUDIT_SQL = f"""
SELECT outcome, count(*) AS row_count, count(*) FILTER (WHERE v BETWEEN 20 AND 50) AS in_range_rows
FROM (SELECT CASE WHEN years_of_exp IS NULL THEN 'missing'
                  WHEN ({_EXP_INT_SQL}) IS NOT NULL THEN 'parsed' ELSE 'unparsable' END AS outcome,
             {_EXP_INT_SQL} AS v
      FROM partd_prescriber_drug) AS t
GROUP BY outcome
"""

GE65_SUPPRESSION_BY_STATE_SQL = """
SELECT nppes_provider_state AS state, count(*) AS row_count,
       count(*) FILTER (WHERE ge65_suppress_flag IN ('*', '#')) AS suppressed_rows,
       count(*) FILTER (WHERE bene_count_ge65_suppress_flag IN ('*', '#')) AS bene_suppressed_rows,
       count(*) FILTER (WHERE ge65_suppress_flag IN ('*', '#')) / count(*) AS suppressed_share
FROM partd_prescriber_drug GROUP BY nppes_provider_state
"""

GENERIC_SHARE_BY_STATE_SQL = CLEAN_TABLES_SQL + f"""
, g AS (
  SELECT nppes_provider_state AS presc_state, coalesce({_CLAIM_INT_SQL}, fill_value) AS tx_count,
         coalesce(drug_name = generic_name, false) AS generic
  FROM partd_prescriber_drug CROSS JOIN filler
  WHERE npi IS NOT NULL AND drug_name IS NOT NULL)
SELECT presc_state, count(*) AS claim_rows, count(*) FILTER (WHERE generic) AS generic_rows,
       CAST(sum(tx_count) AS BIGINT) AS total_claims,
       CAST(sum(tx_count) FILTER (WHERE generic) AS BIGINT) AS generic_claims,
       CASE WHEN sum(tx_count) IS NULL OR sum(tx_count) = 0 THEN NULL
            ELSE coalesce(sum(tx_count) FILTER (WHERE generic), 0) / sum(tx_count) END AS generic_claim_share
FROM g GROUP BY presc_state
"""

_DECIMAL_SQL = (
    "CASE WHEN regexp_matches(total_drug_cost, '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$') "
    "THEN TRY_CAST(trim(total_drug_cost) AS DOUBLE) "
    "WHEN regexp_matches(total_drug_cost, '^ *[Nn][Aa][Nn] *$') THEN CAST('NaN' AS DOUBLE) END"
)
_SUPPLY_INT_SQL = _CLAIM_INT_SQL.replace("total_claim_count", "total_day_supply")


def _failing(column: str, parsed: str) -> str:
    return (
        f"SELECT npi, drug_name, source_file, received_at, '{column}' AS column_name, {column} AS raw_value "
        f"FROM partd_prescriber_drug WHERE {column} IS NOT NULL AND ({parsed}) IS NULL"
    )


UNPARSABLE_VALUES_SQL = "\nUNION ALL\n".join(
    [
        _failing("total_claim_count", _CLAIM_INT_SQL),
        _failing("total_day_supply", _SUPPLY_INT_SQL),
        _failing("total_drug_cost", _DECIMAL_SQL),
        _failing("years_of_exp", _EXP_INT_SQL),
    ]
)


def file_batch(source_file: Column | str) -> Column:
    """The delivery number of a landed file ('..._bNNNNNNN.csv'); larger came later."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    n = F.regexp_extract(c, r"_b([0-9]+)", 1)
    return F.when(n == "", F.lit(None)).otherwise(n.cast(T.LongType()))


def restatement_deltas(raw: DataFrame) -> DataFrame:
    """Per landed file: the (npi, drug, data year) keys it restates and how much they moved.

    Exact repeats of a landed row are counted once.  Each key is summed per
    file first, so a key's window holds at most one row per file however
    many rows the key has; a key restates when an earlier-delivered file
    carried it.  claims_delta and cost_delta add up (this file - previous
    file) over the restated keys, nulls ignored.
    """
    cost = C.parse_decimal("total_drug_cost")
    # Repeats are told by a fingerprint of the whole row, so that only the summed columns are held and shuffled.
    rows = raw.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull()).select(
        "npi",
        "drug_name",
        "source_file",
        C.parse_int("total_claim_count").alias("claims"),
        F.when(~F.isnan(cost), cost.cast(T.DecimalType(38, 10))).alias("cost"),
        C.row_fingerprint(raw.schema).alias("__fp"),
    ).distinct()
    per_file = rows.groupBy("npi", "drug_name", C.data_year("source_file").alias("data_year"), "source_file").agg(
        F.sum("claims").cast(_L).alias("claims"), F.sum("cost").alias("cost")
    )
    w = Window.partitionBy("npi", "drug_name", "data_year").orderBy(file_batch("source_file"), "source_file")
    versions = per_file.select(
        "*",
        F.lag("claims").over(w).alias("prev_claims"),
        F.lag("cost").over(w).alias("prev_cost"),
        (F.row_number().over(w) > 1).alias("restates"),
    )
    return (
        versions.groupBy("source_file")
        .agg(
            F.first("data_year").alias("data_year"),
            F.count_if("restates").cast(_L).alias("restated_keys"),
            F.sum(F.when(F.col("restates"), F.col("claims") - F.col("prev_claims"))).cast(_L).alias("claims_delta"),
            F.coalesce(F.sum(F.when(F.col("restates"), F.col("cost") - F.col("prev_cost"))), F.lit(0))
            .cast(T.DoubleType())
            .alias("cost_delta"),
        )
    )


RESTATEMENT_DELTAS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM partd_prescriber_drug WHERE npi IS NOT NULL AND drug_name IS NOT NULL),
per_file AS (
  SELECT npi, drug_name,
         CASE WHEN regexp_extract(source_file, 'partd_([0-9]{{4}})', 1) = '' THEN NULL
              ELSE regexp_extract(source_file, 'partd_([0-9]{{4}})', 1) END AS data_year,
         source_file,
         CAST(sum({_CLAIM_INT_SQL}) AS BIGINT) AS claims,
         sum(CASE WHEN NOT isnan({_DECIMAL_SQL}) THEN CAST({_DECIMAL_SQL} AS DECIMAL(38, 10)) END) AS cost
  FROM rows GROUP BY 1, 2, 3, 4),
versions AS (
  SELECT *,
         lag(claims) OVER w AS prev_claims, lag(cost) OVER w AS prev_cost, row_number() OVER w > 1 AS restates
  FROM per_file
  WINDOW w AS (PARTITION BY npi, drug_name, data_year
               ORDER BY TRY_CAST(regexp_extract(source_file, '_b([0-9]+)', 1) AS BIGINT), source_file))
SELECT source_file, first(data_year) AS data_year, count(*) FILTER (WHERE restates) AS restated_keys,
       CAST(sum(CASE WHEN restates THEN claims - prev_claims END) AS BIGINT) AS claims_delta,
       CAST(coalesce(sum(CASE WHEN restates THEN cost - prev_cost END), 0) AS DOUBLE) AS cost_delta
FROM versions GROUP BY source_file
"""


def late_file_latency(raw: DataFrame) -> DataFrame:
    """Per data year, its last file to restate a key of an earlier one, and how long after the year it arrived.

    A file restates when it holds an (npi, drug) that a file of the same year had
    held before it arrived.  One aggregation per key finds both ends.
    """
    arrivals = raw.groupBy("source_file").agg(F.max("received_at").alias("arrived_at"))
    held = raw.select("npi", "drug_name", "source_file").distinct().join(arrivals, "source_file")
    file = F.struct("arrived_at", "source_file")
    keys = held.groupBy(C.data_year("source_file").alias("data_year"), "npi", "drug_name").agg(
        F.min("arrived_at").alias("first"), F.max(file).alias("last")
    )
    restates = F.col("npi").isNotNull() & F.col("drug_name").isNotNull() & (F.col("last.arrived_at") > F.col("first"))
    last = keys.groupBy("data_year").agg(F.max(F.when(restates, F.col("last"))).alias("file"))
    year_end = F.unix_date(F.make_date(F.col("data_year").cast("int") + 1, F.lit(1), F.lit(1)))
    return last.select(
        "data_year",
        "file.source_file",
        "file.arrived_at",
        (F.unix_micros("file.arrived_at") / F.lit(86_400_000_000) - year_end).alias("delay_days"),
    )


LATE_FILE_LATENCY_SQL = """
WITH files AS (
  SELECT source_file, regexp_extract(source_file, 'partd_([0-9]{4})', 1) AS data_year, max(received_at) AS arrived_at
  FROM partd_prescriber_drug GROUP BY source_file),
held AS (
  SELECT DISTINCT npi, drug_name, data_year, source_file, arrived_at
  FROM partd_prescriber_drug JOIN files USING (source_file) WHERE npi IS NOT NULL AND drug_name IS NOT NULL),
restating AS (
  SELECT DISTINCT a.data_year, a.source_file, a.arrived_at
  FROM held AS a JOIN held AS b USING (npi, drug_name, data_year) WHERE b.arrived_at < a.arrived_at),
last AS (
  SELECT * FROM restating
  QUALIFY row_number() OVER (PARTITION BY data_year ORDER BY arrived_at DESC, source_file DESC) = 1)
SELECT y.data_year, last.source_file, last.arrived_at,
       epoch_us(last.arrived_at) / 86400000000 - (make_date(CAST(y.data_year AS INTEGER) + 1, 1, 1) - DATE '1970-01-01')
         AS delay_days
FROM (SELECT DISTINCT data_year FROM files) AS y LEFT JOIN last USING (data_year)
"""


def repair_prescriber_numbers(raw: DataFrame) -> DataFrame:
    """(npi, claim_rows, repaired_npi) of every invalid prescriber number.

    Surrounding spaces are taken off first.  What is still invalid is repaired by
    the only valid number in the table that differs in one character and shares a
    prescriber's name with it; where none or several qualify there is no repair.
    """
    trimmed = F.trim("npi")
    name = F.upper(F.trim(C.full_name("nppes_provider_first_name", "nppes_provider_last_org_name")))
    numbers = raw.where("npi IS NOT NULL").groupBy("npi", trimmed.alias("number"), name.alias("name")).agg(F.count("*").alias("n"))
    numbers = numbers.withColumn("valid", C.npi_problem("number").isNull()).checkpoint()  # a row per number and name
    named = numbers.where("name <> ''").select("number", "name", "valid").distinct()
    near = (
        named.where("NOT valid")
        .join(named.where("valid").select(F.col("number").alias("right"), "name"), "name")
        .where((F.length("number") == F.length("right")) & (F.levenshtein("number", "right", 1) == 1))
    )
    repairs = near.groupBy("number").agg(F.min("right").alias("first"), F.max("right").alias("last")).where("first = last")
    wrong = numbers.where(C.npi_problem("npi").isNotNull()).groupBy("npi", "number", "valid").agg(F.sum("n").alias("claim_rows"))
    repaired = F.when(F.col("valid"), F.col("number")).otherwise(F.col("first"))
    return wrong.join(repairs, "number", "left").select("npi", "claim_rows", repaired.alias("repaired_npi"))
