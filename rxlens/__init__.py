"""rxlens: prescription-claims reporting on Spark.

Landed prescriber-by-drug claim files and a table of places become clean typed
tables, quality profiles, two published reports (prescribers per city, lowest
claim counts per state) and supporting analyses, written to file snapshots,
partitioned catalog tables and databases.  See README.md for the layout;
:mod:`rxlens.plans.jobs` has one ``(spark, data_dir)`` entry point per query.
"""
