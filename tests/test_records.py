"""CSV records that span lines and file blocks, against Spark's reader of whole files. All lines are made up for these tests."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tillroll.sources import files
from tillroll.sources.records import csv_records, ends_inside

VALUES = ["plain", "with, comma", "two\nlines", 'say ""hi""'.replace('""', '"'), "", "\n\n", "ends\n", '"', '",\n"', "żółć", " space ", "x" * 300, "a\nb\nc" * 30]


def test_open_values_at_line_ends():
    assert [ends_inside(line, False) for line in (b'a,"b', b'"a ""', b'"a"""', b'5" x,b', b'5" x,"b', b'a,b"', b'""', b'"""', b'"a"b,"c')] == [
        True, True, False, False, True, False, False, True, True]
    assert [ends_inside(line, True) for line in (b"a", b'a"', b'a","b', b'a"",b', b'"",x"', b"", b'",","')] == [True, False, True, True, False, True, False]


@pytest.mark.parametrize("encoding,end", [("utf-8", "\n"), ("cp1250", "\n"), ("utf-8", "\r\n")])
def test_blocks_of_a_file_give_the_records_of_the_whole(spark, tmp_path, encoding, end):
    pick = random.Random(5)
    rows = [(str(i), pick.choice(VALUES), pick.choice(VALUES)) for i in range(1500)] + [("long", "line\n" * 3000, "x")]
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([("id", "note\nof two lines", "b"), *rows])
    (tmp_path / "a.csv").write_bytes(out.getvalue().encode(encoding))
    (tmp_path / "b.csv").write_bytes(out.getvalue().rstrip("\r\n").encode(encoding))
    (tmp_path / "c.csv").write_bytes(b"id,b\n7,8\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        records = csv_records(spark, [str(tmp_path / "a.csv")], encoding)
        assert records.count() == len(rows) + 1 and records.where("first").count() == 1
        assert spark.read.text(str(tmp_path / "a.csv")).select(F.spark_partition_id()).distinct().count() > 20
        found = files.read_receipt_files(spark, str(tmp_path), encodings=("utf-8", "cp1250")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    written = sorted(((i, a or None, b or None) for i, a, b in rows), key=str)
    for name in ("a.csv", "b.csv"):
        assert sorted(((r.id, r["note\nof two lines"], r.b) for r in found if r.source_path.endswith(name)), key=str) == written
    if end == "\n":
        files.allow_charsets(spark, ["cp1250"])
        whole = spark.read.options(header=True, multiLine=True, escape='"', encoding=encoding).csv(str(tmp_path / "a.csv")).collect()
        assert sorted(map(tuple, whole), key=str) == written
    assert [(r.id, r.b) for r in found if r.source_path.endswith("c.csv")] == [("7", "8")]
