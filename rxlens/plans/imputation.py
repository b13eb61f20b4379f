"""Missing claim counts, estimated from what else a row says.

Boosted trees learn the claim count from the row's other measures (fills, days of
supply, cost, patients, and those of patients of 65 and over).  Rows of some
prescribers are held out of the learning, so that the error of the estimates can
be measured and set against that of filling every gap with the mean.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.functions import columns as C

MEASURES = [
    "total_30_day_fill_count", "total_day_supply", "total_drug_cost", "bene_count",
    "bene_count_ge65", "total_claim_count_ge65", "total_drug_cost_ge65",
]
HELD_OUT_DIGITS = ("0", "5")  # of the prescriber number's ninth place


def _size(measure: str) -> Column:
    """A measure on a log scale; -1 where it is missing or unparsable, which the trees tell apart."""
    value = C.parse_decimal(measure)
    return F.when(value.isNull() | F.isnan(value), F.lit(-1.0)).otherwise(F.log1p(F.greatest(value, F.lit(0.0)))).alias(f"m_{measure}")


def estimate_missing_claim_counts(raw: DataFrame, fit_rows: int = 200_000) -> DataFrame:
    """Rows without a claim count, and held-out rows with one, each with its estimate.

    The trees are fitted on about ``fit_rows`` of the training rows, chosen by a hash
    of their values; every row is estimated.  Estimates are null only if there
    are no training rows.
    """
    count = C.parse_int("total_claim_count")
    held_out = F.substring(F.trim("npi"), 9, 1).isin(*HELD_OUT_DIGITS)
    role = F.when(count.isNull(), "missing").when(held_out, "held_out").otherwise("training")
    keys = ["npi", "drug_name", "source_file", "received_at"]
    rows = raw.where("npi IS NOT NULL AND drug_name IS NOT NULL").select(
        *keys, role.alias("role"), count.alias("tx_count"), *[_size(m) for m in MEASURES]
    )
    training = rows.where("role = 'training'")
    known = training.count()
    wanted = rows.where("role != 'training'")
    if known == 0:
        return wanted.select(*keys, "role", "tx_count", F.lit(None).cast("double").alias("estimated"))
    buckets = 1_000_000
    chosen = F.pmod(F.xxhash64(*keys, "tx_count"), F.lit(buckets)) < max(1, buckets * fit_rows // known)
    sample = training.where(chosen) if known > fit_rows else training
    vectors = VectorAssembler(inputCols=[f"m_{m}" for m in MEASURES], outputCol="features")
    trees = GBTRegressor(labelCol="label", maxDepth=6, maxIter=30, stepSize=0.3, maxBins=128, seed=7, checkpointInterval=-1)
    label = F.log1p(F.greatest("tx_count", F.lit(0))).alias("label")
    model = trees.fit(vectors.transform(sample.select("*", label)))
    guessed = model.transform(vectors.transform(wanted))
    return guessed.select(*keys, "role", "tx_count", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("estimated"))


def estimate_errors(estimates: DataFrame, training_mean: float | None) -> DataFrame:
    """One row: held-out rows, the mean error of their estimates, and that of always taking the training mean."""
    off = F.abs(F.col("estimated") - F.col("tx_count"))
    return estimates.where("role = 'held_out'").agg(
        F.count("*").alias("held_out"),
        F.avg(off).alias("mean_error"),
        F.avg(F.abs(F.lit(training_mean).cast("double") - F.col("tx_count"))).alias("error_of_mean"),
    )


def training_mean(raw: DataFrame) -> float | None:
    """The mean claim count of the rows that the trees may learn from."""
    known = raw.where("npi IS NOT NULL AND drug_name IS NOT NULL").where(~F.substring(F.trim("npi"), 9, 1).isin(*HELD_OUT_DIGITS))
    return known.agg(F.avg(C.parse_int("total_claim_count"))).first()[0]
