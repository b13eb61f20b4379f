"""Merging the files of a partitioned table."""

import uuid

from conftest import norm_rows

from rxlens.sinks import compaction


def test_finding_the_new_folders_sorts_no_rows(spark, tmp_path):
    spark.createDataFrame([(i, "CA" if i % 2 else None) for i in range(9)], "id int, state string").write.partitionBy("state").parquet(f"{tmp_path}/t")
    folders = compaction._folders(spark.read.parquet(f"{tmp_path}/t"), "state")
    assert "Sort" not in folders._jdf.queryExecution().executedPlan().toString()
    assert {(r.state, r.folder.rsplit("/", 1)[1]) for r in folders.collect()} == {("CA", "state=CA"), (None, "state=__HIVE_DEFAULT_PARTITION__")}


def test_open_writers_keep_rows_and_setting(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"S{i % 3}") for i in range(9)], "id int, state string").repartition(1)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with compaction._open_writers(spark, 8):
        rows.write.partitionBy("state").parquet(f"{tmp_path}/out")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert norm_rows(spark.read.parquet(f"{tmp_path}/out").collect()) == norm_rows(rows.collect())
