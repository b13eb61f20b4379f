"""Structured Streaming over landed claim files.

Every query reads the landing folder as a file stream under the fixed text
schema and keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off.  Results go to durable sinks:

* the raw ingest writes Parquet through Spark's file sink, whose commit log
  makes each batch visible exactly once;
* running totals are small and rewritten whole each batch;
* the current-version table takes each batch as a part of its own.

A stream's state is split into a fixed number of partitions when it first starts.
Every batch has a task for each of them, and every task reports on all of them to
the Spark driver.  Batches are of bounded size, so :data:`STATE_PARTITIONS` are
enough however many partitions the session shuffles whole tables into.

Queries run with an ``availableNow`` trigger by default, which processes what
has landed in bounded batches and stops; a scheduler can rerun them, or a
``processingTime`` trigger can keep them running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxlens.functions import columns as C
from rxlens.plans import current, presets
from rxlens.sources.files import LANDED_CSV_OPTIONS, path_exists
from rxlens.sources.schemas import RAW_CLAIMS_SCHEMA

_L = T.LongType()

STATE_PARTITIONS = 48

# State that grows with the rows is kept on disk; batches store their changes to it only.
_STATE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_claims_stream(spark: SparkSession, folder: str, fmt: str = "csv", max_bytes_per_trigger: int = 256 * 1024 * 1024) -> DataFrame:
    """Landed claim files as a stream: text columns plus ``received_at``, no inference.

    A batch takes files of up to ``max_bytes_per_trigger`` in all, at least one.  Each
    batch costs the same to start and commit however little it holds, so batches go by
    size: many small files share one.

    CSV headers are checked against the fixed column list, so a file with
    columns in another order fails instead of being misread.
    """
    reader = spark.readStream.schema(RAW_CLAIMS_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if fmt == "csv":
        reader = reader.options(**LANDED_CSV_OPTIONS).option("enforceSchema", False)
    return reader.format(fmt).load(folder)


@contextmanager
def _settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Session settings for a query that starts here, restored afterwards; the query keeps them."""
    previous = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(spark: SparkSession, writer, trigger: dict | None, settings: Mapping[str, str] | None = None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with _settings(spark, settings or {}):
        query = writer.start()
    if "processingTime" not in (trigger or {}):  # such a query runs until the caller stops it
        query.awaitTermination()
    return query


def _state_settings(spark: SparkSession, on_disk: bool = False) -> dict[str, str]:
    """Settings for a stream with state.  A state store that the session names is used as it is."""
    partitions = min(STATE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = _STATE_ON_DISK if on_disk and spark.conf.get(f"{_STATE}.providerClass", None) is None else {}
    return {"spark.sql.shuffle.partitions": str(partitions), **stored}


def ingest_claims(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every landed row, unchanged, to a Parquet table exactly once."""
    writer = stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _run(stream.sparkSession, writer.outputMode("append"), trigger)


def dedupe_claims(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    watermark_delay: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each distinct landed row once across all batches and restarts.

    The dedupe state holds one 128-bit fingerprint per distinct row, not the
    row itself.  Without ``watermark_delay`` the state is kept for good, so the
    result is exact whatever the batching; with it, state older than the
    watermark on ``received_at`` is dropped, bounding memory, and a copy
    arriving later than the delay is no longer recognised.
    """
    keyed = stream.withColumn("__fp", C.row_fingerprint(stream.schema))
    if watermark_delay:
        deduped = keyed.withWatermark("received_at", watermark_delay).dropDuplicates(["__fp", "received_at"])
    else:
        deduped = keyed.dropDuplicates(["__fp"])
    writer = (
        deduped.drop("__fp")
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(stream.sparkSession, writer, trigger, _state_settings(stream.sparkSession, on_disk=True))


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def state_claim_counts(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running rows and parsed claims per raw state text, rewritten after each batch."""
    totals = stream.groupBy(F.col("nppes_provider_state").alias("state")).agg(
        F.count(F.lit(1)).cast(_L).alias("row_count"),
        F.sum(C.parse_int("total_claim_count")).cast(_L).alias("total_claims"),
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(table_path))
    )
    return _run(stream.sparkSession, writer, trigger, _state_settings(stream.sparkSession))


def daily_arrivals(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows per UTC arrival date; late rows update their earlier day."""
    counts = stream.groupBy(C.utc_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).cast(_L).alias("row_count")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(table_path))
    )
    return _run(stream.sparkSession, writer, trigger, _state_settings(stream.sparkSession))


def daily_arrivals_watermarked(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    lateness: str = "2 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Daily arrival counts finalised once the watermark passes the day's end.

    Each day is emitted once, when ``lateness`` has passed after it; rows that
    arrive later than that are dropped, and the state holds only open days.
    """
    counts = (
        stream.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).cast(_L).alias("row_count"))
        .select(C.utc_date(F.col("day.start")).alias("arrival_date"), "row_count")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(stream.sparkSession, writer, trigger, _state_settings(stream.sparkSession))


def city_report_stream(
    stream: DataFrame,
    cities: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the city report current as claim rows arrive against fixed places.

    The state is the set of distinct (state, city, prescriber) triples, kept by
    a streaming dedupe; their per-city counts are a streaming aggregate, and
    each batch joins the (small) per-city table to the places and rewrites the
    report.
    """
    claims = presets.parse_claim_rows(stream)
    triples = (
        claims.where(F.col("presc_state").isNotNull() & F.col("presc_city").isNotNull())
        .select("presc_state", "presc_city", "presc_id")
        .dropDuplicates()
    )
    per_city = triples.groupBy("presc_state", "presc_city").agg(F.count(F.lit(1)).cast(_L).alias("num_prescriber"))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        places = cities.select("*", F.coalesce(C.token_count("zips"), F.lit(-1)).alias("num_zips"))
        report = places.join(
            batch, (places["state_id"] == batch["presc_state"]) & (places["city"] == batch["presc_city"]), "inner"
        ).select("city", "state_name", "country_name", "population", "num_zips", "num_prescriber")
        report.write.mode("overwrite").parquet(table_path)

    writer = per_city.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_batch)
    return _run(stream.sparkSession, writer, trigger, _state_settings(stream.sparkSession, on_disk=True))


def latest_claims_stream(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch to a current-state table, to be read with :func:`rxlens.plans.current.current_claims`.

    A batch writes its own rows only and replaces them when it is replayed, so a
    stop at any point loses nothing.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: current.merge_claims(batch, table, number))
    return _run(stream.sparkSession, writer, trigger)
