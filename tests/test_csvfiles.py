"""CSV files whose columns are found by name and whose types come from the values."""

import os
import tempfile

import pytest

from riskframe.sources.csvfiles import column_report, ingest_undeclared_csv, read_undeclared_csv
from riskframe.sources.ingest import read_csv_table
from riskframe.sources.tables import SCHEMAS


def folder_with(**files):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


def test_types_from_all_values_and_columns_by_name(spark):
    path = folder_with(
        a='id,amount,note,big,void,code\n1,2.5,"a, ""b""\nc",9223372036854775807,NA,007\n2,NA, x ,1,,8\n',
        b="code,void,big,note,amount,id,more\n9,null,9223372036854775808,5,-inf,3,new\n+1,NaN,2,,1e3,4,\n",
    )
    table = read_undeclared_csv(spark, path)
    assert dict(table.dtypes) == {"id": "bigint", "amount": "double", "note": "string", "big": "double", "void": "double", "code": "bigint", "more": "string"}
    rows = {r.id: r for r in table.collect()}
    assert rows[1].note == 'a, "b"\nc' and rows[2].note == " x " and rows[3].note == "5" and rows[4].note is None
    assert [rows[i].amount for i in (1, 2, 3, 4)] == [2.5, None, float("-inf"), 1000.0]
    assert [rows[i].code for i in (1, 2, 3, 4)] == [7, 8, 9, 1] and rows[1].more is None and rows[3].more == "new"


def test_declared_table_with_reordered_and_extra_columns(spark, sf001):
    names = SCHEMAS["bureau_balance"].fieldNames()
    path = folder_with(a="STATUS,EXTRA,SK_ID_BUREAU,MONTHS_BALANCE\nC,x,5,-1\n", b=",".join(names) + "\n6,-2,0\n")
    table = read_csv_table(spark, path, "bureau_balance")
    assert table.columns == names
    assert sorted(tuple(r) for r in table.collect()) == [(5, -1, "C"), (6, -2, "0")]
    with pytest.raises(ValueError, match="STATUS"):
        read_csv_table(spark, folder_with(a="SK_ID_BUREAU,MONTHS_BALANCE\n1,2\n"), "bureau_balance")


def test_report_counts(spark):
    path = folder_with(t="x,y\n0.0,a\n-0.0,b\n1.5,NA\n,a\n")
    got = {r.column_name: tuple(r)[2:] for r in ingest_undeclared_csv(spark, {"t": path}, tempfile.mkdtemp(prefix="csv-out-")).collect()}
    assert got == {"x": ("double", 4, 1, 2), "y": ("string", 4, 1, 2)}
    empty = read_undeclared_csv(spark, folder_with(t="x,y\n"))
    assert [tuple(r) for r in column_report(empty, "t").collect()] == [("t", "x", "double", 0, 0, 0), ("t", "y", "double", 0, 0, 0)]


def test_whole_numbers_stay_whole_beside_missing_ones(spark):
    table = read_undeclared_csv(spark, folder_with(t="id,n\n1,NA\n,7\n9007199254740993,8\n"))
    assert dict(table.dtypes) == {"id": "bigint", "n": "bigint"}
    assert {r.id for r in table.collect()} == {1, None, 9007199254740993}


def test_report_counts_numbers_without_making_them_text(spark):
    table = spark.createDataFrame([(1, 0.0), (2, -0.0), (None, 1.5), (2, None)], "id long, x double")
    plans = []
    collect = type(table).collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(table), "collect", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or collect(df))
        report = column_report(table, "t")
    assert plans and "as string" not in plans[0]
    assert [tuple(r)[3:] for r in report.collect()] == [(4, 1, 2), (4, 1, 2)]


def test_a_folder_without_records_is_an_error(spark):
    with pytest.raises(ValueError, match="no CSV"):
        read_undeclared_csv(spark, folder_with(t=""))
