"""Records with line breaks, cut into blocks at any place, against Spark's own reader of whole files."""

import random

import pytest

from rxlens.sources.files import LANDED_CSV_OPTIONS, scan_folder
from rxlens.sources.records import csv_records, multi_line_csv


@pytest.fixture
def small_blocks(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def cut(size):
        for k in old:
            spark.conf.set(k, str(size))

    yield cut
    for k, v in old.items():
        spark.conf.set(k, v)


def made_up_rows(seed, n=60):
    draw = random.Random(seed)
    parts = ["a", "é", ",", "\n", "\n\n", "\r\n", '"', "\\", " ", "long text " * 9]
    return [(str(i), "".join(draw.choices(parts, k=draw.randrange(1, 9))) + ".", draw.choice([None, "", "x"])) for i in range(n)]


@pytest.mark.parametrize("size", [7, 64, 300, 100000])
def test_blocks_of_any_size_give_the_rows_of_whole_files(spark, small_blocks, tmp_path, size):
    columns = "id string, text string, other string"
    rows = made_up_rows(size)
    data = spark.createDataFrame(rows, columns).coalesce(2)
    data.write.options(**LANDED_CSV_OPTIONS, quoteAll=True, emptyValue="").csv(str(tmp_path / "in"))
    paths = [str(p) for p in (tmp_path / "in").glob("part-*")]
    want = spark.read.options(**LANDED_CSV_OPTIONS, multiLine=True).schema(columns).csv(paths).collect()
    small_blocks(size)
    got = multi_line_csv(spark, paths, ["id", "text", "other"], LANDED_CSV_OPTIONS)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want), key=repr)
    assert {(r.id, r.text) for r in want} == {r[:2] for r in rows}
    if size < 1000:
        assert spark.read.text(paths).rdd.getNumPartitions() > 8


def test_windows_line_ends_blank_lines_and_a_missing_last_break(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'a,b\r\n1,"x\r\ny"\r\n\r\n2,z')
    records = csv_records(spark, [str(tmp_path / "one.csv")]).orderBy("line").collect()
    assert [r.record for r in records] == ["a,b", '1,"x\r\ny"', "2,z"]
    rows = scan_folder(spark, str(tmp_path), multi_line=True).collect()
    assert {tuple(r) for r in rows} == {("1", "x\r\ny"), ("2", "z")}
    (tmp_path / "one.csv").write_text('a,b\n1,"x\ny",3\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_folder(spark, str(tmp_path), multi_line=True).collect()
