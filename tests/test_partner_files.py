"""Files of mixed formats and dialects as one table, date cells, and landing files as SQL tables.

The file contents here are made up for the tests.
"""

import csv
import datetime as dt
import io
import os
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook import jobs

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
FILES = "path string, content binary, separator string, encoding string, null_tokens array<string>"


HEADER = ["Rental Start", "MARKET PLACE", "Customer Site ID", "Product Code", "Equipment Rental Payment/Month"]


def parquet_file(**columns) -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table({name.replace("__", "/").replace("_", " "): values for name, values in columns.items()}), out)
    return out.getvalue()


def plain_partner_rows(folder: str) -> set[tuple]:
    """The records of all partner files by other means: the csv module, pyarrow and a walk through the sheet."""
    found = set()
    for file in pq.read_table(f"{folder}/partner_files.parquet").to_pylist():
        path, content = file["path"], file["content"]
        if path.lower().endswith(".csv"):
            rows = list(csv.DictReader(io.StringIO(content.decode(file["encoding"]), newline=""), delimiter=file["separator"]))
            rows = [{k: None if v in file["null_tokens"] else v for k, v in row.items()} for row in rows]
        elif path.endswith(".parquet"):
            try:
                rows = pq.read_table(io.BytesIO(content)).to_pylist()
            except pa.ArrowInvalid:
                continue
        elif path.endswith(".xlsx"):
            sheet = ET.fromstring(zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml"))
            cells = [{c.get("r")[0]: "".join(c.itertext()) for c in row} for row in sheet.iter(f"{{{MAIN}}}row")]
            rows = [{name: row.get(letter) for letter, name in cells[0].items()} for row in cells[1:]]
            for row in rows:
                if row["Rental Start"]:
                    row["Rental Start"] = dt.date(1899, 12, 30) + dt.timedelta(int(row["Rental Start"]))
        else:
            continue
        for n, row in enumerate(rows, 1):
            start = row["Rental Start"]
            site = row["Customer Site ID"]
            found.add((path, n, row["MARKET PLACE"], site, row["Product Code"], str(start) if start else None, row["Equipment Rental Payment/Month"]))
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_partner_tables_match_plain_reading(spark, data_root, name):
    folder = f"{data_root}/{name}"
    found = jobs.partner_rental_intake(spark, folder).collect()
    expected = {row[:6]: row[6] for row in plain_partner_rows(folder)}
    assert {(*r[:5], str(r[5]) if r[5] else None) for r in found} == set(expected)
    assert len(found) == len(expected)
    for r in found:
        raw = expected[(*r[:5], str(r[5]) if r[5] else None)]
        try:
            number = float(str(raw).replace(",", ""))
        except ValueError:
            number = None
        assert r.amount == (None if number != number else number), raw
