"""Readers on invented text files."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.sources import fixed_width_columns, read_file_set, read_numeric_table, read_ragged, read_with_banner


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_banner_lines_are_skipped_by_position(spark, scratch):
    # Made-up file: four banner lines, the last equal to a data line.
    data = ['1,"Name, with comma",x', "2,plain,y"]
    _write(f"{scratch}/banner/a.csv", ["Title line", "", "more text", data[1], "id,name,code"] + data)
    _write(f"{scratch}/banner/b.csv", ["Title line", "", "more text", data[1], "id,name,code", "3,third,z"])
    got = sorted(tuple(r) for r in read_with_banner(spark, f"{scratch}/banner", 4).collect())
    assert got == [("1", "Name, with comma", "x"), ("2", "plain", "y"), ("3", "third", "z")]


def test_numeric_table_fills_bad_cells(spark, scratch):
    _write(f"{scratch}/num/a.tsv", ["1\t2.5\tN", "3\t\t4", "x\t5"])
    rows = read_numeric_table(spark, f"{scratch}/num", "\t", 0.0)
    assert rows.columns == ["c0", "c1", "c2"]
    assert sorted(tuple(r) for r in rows.collect()) == [(0.0, 5.0, 0.0), (1.0, 2.5, 0.0), (3.0, 0.0, 4.0)]


def test_ragged_rows_fold_surplus_into_text(spark, scratch):
    _write(f"{scratch}/rag/a.txt", ["F,CN1,Alpha County, AA,1,T,3", "B,MT2,A-B, AA-BB, Metro Area,0,T,4",
                                    "G,CT3,No comma city,2,F,5"])
    rows = read_ragged(spark, f"{scratch}/rag", ["t", "code", "text", "level", "sel", "seq"],
                       ["string", "string", "string", "int", "string", "string"], overflow=3)
    got = {r["code"]: (r["text"], r["level"], r["seq"]) for r in rows.collect()}
    assert got == {"CN1": ("Alpha County, AA", 1, "3"), "MT2": ("A-B, AA-BB, Metro Area", 0, "4"),
                   "CT3": ("No comma city", 2, "5")}


def test_file_set_tags_rows_with_their_year(spark, scratch):
    _write(f"{scratch}/set/1897.csv", ["S1,18970101,TMAX,10.0,,,X,0700", "S1,18970102,TMIN,-5.0,,Q,X"])
    _write(f"{scratch}/set/2017.csv", ["S2,20170101,PRCP,0.0,T,,,"])
    schema = StructType([StructField("id", StringType()), StructField("day", StringType()),
                         StructField("kind", StringType()), StructField("value", DoubleType()),
                         StructField("m", StringType()), StructField("q", StringType()),
                         StructField("s", StringType()), StructField("t", StringType())])
    rows = read_file_set(spark, f"{scratch}/set", schema, "file_year", r"(\d{4})\.csv")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1897, "S1", "18970101", "TMAX", 10.0, None, None, "X", "0700"),
                   (1897, "S1", "18970102", "TMIN", -5.0, None, "Q", "X", None),
                   (2017, "S2", "20170101", "PRCP", 0.0, "T", None, None, None)]


def test_fixed_width_short_lines(spark):
    df = spark.createDataFrame([("AB  12",), ("CD",), ("",)], "line string")
    cols = fixed_width_columns(F.col("line"), [("a", 1, 2), ("b", 5, 2)])
    got = [tuple(r) for r in df.select(cols["a"], cols["b"]).collect()]
    assert got == [("AB", "12"), ("CD", None), (None, None)]
