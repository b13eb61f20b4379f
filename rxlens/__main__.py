"""Command line: run the whole publication once.

    spark-submit --py-files rxlens.zip rxlens/__main__.py --places <folder> --claims <folder> --output <root> \
        [--jdbc-url URL --jdbc-properties props.json] [--run-ts 2024-05-06T07:08:09]

Exits with status 1 on any error; earlier writes of the run stay in place,
and a rerun for the same ``--run-ts`` with ``--idempotent`` replaces them.
With ``--whole`` readers see nothing of a run before all of it is published.
Connection properties are read from a file so they never appear in a process
listing or a log.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys

log = logging.getLogger("rxlens")


def _parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="rxlens", description=__doc__.splitlines()[0])
    p.add_argument("--places", required=True, help="places landing folder (Parquet)")
    p.add_argument("--claims", required=True, help="claims landing folder (CSV or Parquet files)")
    p.add_argument("--output", required=True, help="root folder of the file snapshots")
    p.add_argument("--city-table", default="cities.df_city")
    p.add_argument("--prescriber-table", default="prescribers.df_prescriber")
    p.add_argument("--jdbc-url", default=None)
    p.add_argument("--jdbc-properties", default=None, help="JSON file of connection properties")
    p.add_argument("--run-ts", default=None, help="run time (ISO 8601, UTC); default now")
    p.add_argument("--idempotent", action="store_true", help="replace this run's rows instead of appending")
    p.add_argument("--whole", action="store_true", help="show all reports in all sinks at once, when the run has finished")
    p.add_argument("--dedupe", action="store_true", help="drop whole-row duplicate claims after the fill")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _parse_args(sys.argv[1:] if argv is None else argv)
    try:
        from pyspark.sql import SparkSession

        from rxlens import workspace
        from rxlens.plans import atomic, presets, publish
        from rxlens.sources.files import scan_folder
        from rxlens.sources.schemas import RAW_CLAIMS_SCHEMA

        spark = SparkSession.builder.appName("rxlens-publish").getOrCreate()
        run_ts = (
            dt.datetime.fromisoformat(args.run_ts).replace(tzinfo=dt.timezone.utc)
            if args.run_ts
            else workspace.run_time_now()
        )
        props = {}
        if args.jdbc_properties:
            with open(args.jdbc_properties, encoding="utf-8") as fh:
                props = json.load(fh)
        targets = publish.PublishTargets(
            output_root=args.output,
            city_table=args.city_table,
            prescriber_table=args.prescriber_table,
            jdbc_url=args.jdbc_url,
            jdbc_properties=props,
        )
        if args.whole:
            with publish.Staging(spark) as staging:
                cities = presets.clean_cities(scan_folder(spark, args.places))
                parsed = staging.stored(presets.parse_claim_rows(scan_folder(spark, args.claims, RAW_CLAIMS_SCHEMA)), "claims")
                claims = presets.fill_claim_counts(parsed)
                claims = staging.stored(claims.dropDuplicates(), "distinct_claims") if args.dedupe else claims
                reports = {"city_report": presets.city_report(cities, claims), "prescriber_report": presets.prescriber_report(claims)}
                log.info("published: %s", atomic.publish_whole(spark, reports, targets, run_ts.isoformat()))
        elif args.idempotent:
            workspace.work_root(spark)
            cities = presets.clean_cities(scan_folder(spark, args.places))
            claims = presets.clean_claims(scan_folder(spark, args.claims, RAW_CLAIMS_SCHEMA))
            marker = publish.republish_run(spark, cities, claims, targets, run_ts)
            log.info("run %s published; marker %s", run_ts.isoformat(), marker)
        else:
            counts = publish.publish_reports(spark, args.places, args.claims, targets, run_ts, dedupe=args.dedupe)
            for row in counts.collect():
                log.info("%s: %d rows", row["report"], row["row_count"])
        return 0
    except Exception:
        log.exception("publication failed")
        return 1


if __name__ == "__main__":
    sys.exit(main())
