"""Prices and volumes from current claim versions: cost indexes and totals as they became known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions import columns as C
from rxlens.plans import presets
from rxlens.plans.publish import LATEST_VERSIONS_SQL

_MONEY = T.DecimalType(38, 10)


def prescriber_cost_index(latest: DataFrame) -> DataFrame:
    """Each prescriber's drug cost against what the same claims cost at national prices.

    An index above 1 means higher prices for the same drugs; a costly choice of
    drugs leaves it at 1.  ``latest`` holds current claim versions.  Claims are
    summed per prescriber and drug before the national prices are joined.
    """
    claims = presets.clean_claims(latest).where("total_drug_cost IS NOT NULL AND NOT isnan(total_drug_cost) AND tx_count > 0")
    per_drug = claims.groupBy("presc_id", "drug_name").agg(
        F.sum("tx_count").alias("claims"), C.exact_money_sum("total_drug_cost").alias("cost")
    )
    price = (C.exact_money_sum("cost") / F.sum("claims")).alias("price")
    expected = F.sum(F.col("claims") * F.col("price"))
    return (
        per_drug.join(per_drug.groupBy("drug_name").agg(price), "drug_name")
        .groupBy("presc_id")
        .agg(F.sum("claims").alias("total_claims"), C.exact_money_sum("cost").alias("total_cost"), expected.alias("expected_cost"))
        .withColumn("cost_index", F.when(F.col("expected_cost") != 0, F.col("total_cost") / F.col("expected_cost")))
    )


def yearly_totals_as_known(raw: DataFrame) -> DataFrame:
    """Per data year and month of arrival, the year's rows, claims and cost as known at the end of that month.

    A key's last version of each month replaces the one before, so each adds its
    difference to the month's totals and every row is looked at once, however many
    months there are.  Months without arrivals repeat the month before.
    """
    key = ["npi", "drug_name", "data_year"]
    rows = raw.where("npi IS NOT NULL AND drug_name IS NOT NULL AND received_at IS NOT NULL").withColumns(
        {"data_year": C.data_year("source_file"), "month": F.trunc(C.utc_date("received_at"), "month")}
    )
    newest = Window.partitionBy(*key, "month").orderBy(F.desc("received_at"))
    versions = rows.repartition(*key).withColumn("place", F.rank().over(newest)).where("place = 1").dropDuplicates()
    cost = C.parse_decimal("total_drug_cost")
    amounts = {
        "claim_rows": F.count("*"),
        "total_claims": F.coalesce(F.sum(C.parse_int("total_claim_count")), F.lit(0)),
        "total_cost": F.coalesce(F.sum(F.when(~F.isnan(cost), cost.try_cast(_MONEY))), F.lit(0).cast(_MONEY)),
    }
    states = versions.groupBy(*key, "month").agg(*[amount.alias(name) for name, amount in amounts.items()])
    before = Window.partitionBy(*key).orderBy("month")
    changes = states.select("data_year", "month", *[(F.col(n) - F.coalesce(F.lag(n).over(before), F.lit(0))).alias(n) for n in amounts])
    monthly = changes.groupBy("data_year", "month").agg(*[F.sum(n).alias(n) for n in amounts])  # a few rows a year from here on

    so_far = Window.partitionBy("data_year").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.max("month").over(Window.partitionBy()))
    known = monthly.select("data_year", "month", until.alias("until"), *[F.sum(n).over(so_far).alias(n) for n in amounts])
    return known.select(
        "data_year",
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "claim_rows",
        "total_claims",
        F.col("total_cost").cast("double").alias("total_cost"),
    )


PRESCRIBER_COST_INDEX_SQL = (
    "WITH latest_rows AS (" + LATEST_VERSIONS_SQL + "),\nparsed AS ("
    + presets.PARSED_CLAIMS_SQL.replace("FROM partd_prescriber_drug", "FROM latest_rows")
    + """),
claims AS (
  SELECT presc_id, drug_name, total_drug_cost, coalesce(tx_count, (SELECT trunc(avg(tx_count)) FROM parsed)) AS tx_count
  FROM parsed WHERE total_drug_cost IS NOT NULL AND NOT isnan(total_drug_cost)),
prices AS (SELECT drug_name, sum(total_drug_cost) / sum(tx_count) AS price FROM claims WHERE tx_count > 0 GROUP BY drug_name)
SELECT presc_id, CAST(sum(tx_count) AS BIGINT) AS total_claims, sum(total_drug_cost) AS total_cost,
       sum(tx_count * price) AS expected_cost, sum(total_drug_cost) / nullif(sum(tx_count * price), 0) AS cost_index
FROM claims JOIN prices USING (drug_name) WHERE tx_count > 0 GROUP BY presc_id
"""
)

# Every month looks at all rows received until then.
YEARLY_TOTALS_AS_KNOWN_SQL = r"""
WITH rows AS (
  SELECT DISTINCT *, nullif(regexp_extract(source_file, 'partd_([0-9]{4})', 1), '') AS data_year
  FROM partd_prescriber_drug WHERE npi IS NOT NULL AND drug_name IS NOT NULL),
months AS (
  SELECT data_year, unnest(generate_series(date_trunc('month', min(received_at)),
         (SELECT date_trunc('month', max(received_at)) FROM rows), INTERVAL 1 MONTH)) AS month
  FROM rows GROUP BY data_year),
known AS (
  SELECT month, rows.*, rank() OVER (PARTITION BY month, npi, drug_name, rows.data_year ORDER BY received_at DESC) AS place
  FROM months JOIN rows ON rows.data_year IS NOT DISTINCT FROM months.data_year AND received_at < month + INTERVAL 1 MONTH)
SELECT data_year, CAST(month AS DATE) AS month, count(*) AS claim_rows,
       CAST(coalesce(sum(CASE WHEN regexp_matches(total_claim_count, '^ *[+-]?[.][0-9]+ *$') THEN 0
         ELSE TRY_CAST(regexp_extract(total_claim_count, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) END), 0) AS BIGINT) AS total_claims,
       coalesce(sum(CASE WHEN regexp_matches(total_drug_cost, '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$')
         THEN TRY_CAST(trim(total_drug_cost) AS DOUBLE) END), 0) AS total_cost
FROM known WHERE place = 1 GROUP BY data_year, month
"""
