"""Path-based readers: suffix dispatch, CSV null tokens and type inference, workbooks, Parquet.

The file contents here are made up for the tests.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.plans import billing
from rollbook.session import fresh_folder
from rollbook.sources import files as readers


@pytest.fixture()
def folder(spark):
    path = fresh_folder(spark, "t-files").removeprefix("file:")
    os.makedirs(path)
    return path


def _write(folder, name, content: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(content)


def test_csv_tokens_quotes_and_inferred_types(spark, folder):
    _write(folder, "bills.CSV", (
        'Province,PatientID,AgeRangeID,BillAmount,Flag\n'
        'AB,7,1,"1,000",true\n'
        'NA,8,NA,2000.5,False\n'
        '"say ""x""",#N/A,3,N/A,\n'
    ).encode())
    df = readers.read_file(spark, "bills.CSV", base_dir=folder)
    assert dict(df.dtypes) == {"Province": "string", "PatientID": "bigint", "AgeRangeID": "bigint",
                               "BillAmount": "string", "Flag": "boolean"}
    assert sorted((tuple(r) for r in df.collect()), key=str) == sorted([
        ("AB", 7, 1, "1,000", True), (None, 8, None, "2000.5", False), ('say "x"', None, 3, None, None)], key=str)


def test_csv_with_declared_schema_and_columns(spark, folder):
    _write(folder, "a.csv", b"x,y,z\n1,2.5,q\nbad,3,r\n")
    df = readers.read_file(spark, "a.csv", base_dir=folder, schema={"x": "bigint", "y": "double"}, columns=["x", "y"])
    assert df.dtypes == [("x", "bigint"), ("y", "double")]
    assert [tuple(r) for r in df.collect()] == [(1, 2.5), (None, 3.0)]


def test_multiline_csv(spark, folder):
    _write(folder, "m.csv", b'a,b\n"line\none",2\n')
    df = readers.read_file(spark, "m.csv", base_dir=folder, multiline=True)
    assert [tuple(r) for r in df.collect()] == [("line\none", 2)]


def test_load_files_mixed_formats_as_named_tables(spark, folder):
    _write(folder, "ages.csv", b"AgeRangeID,AgeRangeLabel\n1,Child\n2,Adult\n")
    buf = pa.BufferOutputStream()
    pq.write_table(pa.table({"Province": ["AB", "AB"], "AgeRangeID": [1, 2], "BillAmount": ["1,000", "2000"]}), buf)
    _write(folder, "bills.parquet", buf.getvalue().to_pybytes())
    tables = readers.load_files(spark, "bills.parquet", "ages.csv", base_dir=folder)
    assert list(tables) == ["bills.parquet", "ages.csv"]
    report = billing.billing_report(tables["bills.parquet"], tables["ages.csv"]).collect()
    assert [tuple(r) for r in report][-1] == ("Grand Total", "Total", 1, 1, 0, 2)
