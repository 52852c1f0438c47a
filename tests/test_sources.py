"""Raw file sources: line numbering across splits, CSV staging by position, zip archives, file shapes."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrameWriter

from contrail.operators.fact import fact_flight_build
from contrail.operators.quality import check_file_shape
from contrail.sources.archives import read_zipped_lines
from contrail.sources.tables import materialize, replace_partitions, replace_table

HEADER = ",".join(f'"{c}"' for c in ["Year", "Quarter", "Month"]) + ","


def data_line(year="2007", city='"New York, NY"', tail='"N1\\"X"', trailing=","):
    fields = [year, "1", "1", "29", "1", '"2007-01-29"', '"JR"', "20186", '"JR"', tail, "800", "10839", "1083901",
              "30142", '"BXM"', city] + [""] * 93
    return ",".join(fields) + trailing


def write(folder, name, lines, end="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(end.join(lines))


def test_zip_archives_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    entries = {"a.csv": ["héllo, wörld", "", "x\r", "last"], "b.csv": ["one"]}
    for name, lines in entries.items():
        with zipfile.ZipFile(os.path.join(folder, name + ".zip"), "w") as zf:
            zf.writestr(name, "".join(line + "\n" for line in lines))
    with zipfile.ZipFile(os.path.join(folder, "multi.zip"), "w") as zf:
        zf.writestr("c.csv", "1\n2\n")
        zf.writestr("d.csv", "3\n")
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in read_zipped_lines(spark, folder).collect())
    expected = sorted([(n, i, line) for n, ls in entries.items() for i, line in enumerate(ls, 1)]
                      + [("c.csv", 1, "1"), ("c.csv", 2, "2"), ("d.csv", 1, "3")])
    assert got == expected


def test_file_shapes(spark):
    rows = [(1, HEADER), (2, data_line()), (3, data_line()), (4, ""), (5, data_line() + "\r"), (6, "9 rows selected")]
    lines = spark.createDataFrame([("f.csv", n, t) for n, t in rows], "file_name string, line_no bigint, line string")
    got = {(r["FieldCount"], r["EndsWithCR"], r["IsHeader"]): (r["Lines"], r["FirstLineNo"]) for r in check_file_shape(lines).collect()}
    assert got[(110, False, False)] == (2, 2)
    assert got[(110, True, False)] == (1, 5)
    assert got[(1, False, False)] == (2, 4)
    assert got[(4, False, True)] == (1, 1)


def test_zipped_csv_stages_rows(spark):
    folder = tempfile.mkdtemp(prefix="zipcsv-")
    name = "otp_2007_01.part-00000.csv"
    with zipfile.ZipFile(os.path.join(folder, name + ".zip"), "w") as zf:
        zf.writestr(name, "\n".join([HEADER, data_line(), "", data_line() + "\r", "2 rows selected"]) + "\n")
    from contrail.sources.archives import read_zipped_csv

    rows = read_zipped_csv(spark, folder).collect()
    assert sorted(r["line_no"] for r in rows) == [2, 4, 5]
    assert {r["SourceFile"] for r in rows} == {name}
    assert all(r["OriginCityName"] == "New York, NY" for r in rows if r["line_no"] != 5)


def test_a_table_is_written_with_few_files_in_each_partition(spark, tmp_path):
    """Tasks that hold rows of all months would sort them all and leave a file each in every month."""
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "int(id % 5) month")
    replace_table(rows, str(tmp_path / "t"), ["month"])
    replace_partitions(rows.where("month > 2"), str(tmp_path / "t"), "month")
    assert [len(list((tmp_path / "t" / f"month={m}").glob("*.parquet"))) for m in range(5)] == [1] * 5
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4000


def test_stored_rows_are_typed_by_compiled_code(spark, monkeypatch):
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, write=DataFrameWriter.parquet: (seen.append(spark.conf.get(name)), write(self, path)))
    before = spark.conf.get(name)
    assert materialize(spark.range(3)).count() == 3
    assert seen == ["8000"] and spark.conf.get(name) == before != "8000"
