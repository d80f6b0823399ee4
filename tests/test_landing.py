"""Landing files: CSV and workbook decoding, the suffix rule, and reports built from files.

The file contents here are made up for the tests.
"""

import csv
import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq
import pytest

from rollbook.functions.names import NULL_TOKENS
from rollbook.plans import billing, landing_jobs, rental

NOW = dt.datetime(2025, 1, 1)


def files_frame(spark, files: dict[str, bytes]):
    data = [(path, NOW, len(content), bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(data, "path string, modified_at timestamp_ntz, length bigint, content binary")


RENTAL_GOLDEN = (
    "MARKET PLACE,Customer Site ID,Product Code,Equipment Rental Payment/Month\n"
    "East,1,A1,25\nEast,1,A2,\"1,200.50\"\nEast,1,A4,30\nEast,2,A1,40\nEast,2,A2,40\nEast,2,C1,40\n"
    "East,3,A1,24.99\nEast,3,A1,$30\nEast,3,A1,nan\nEast,3,A1,\nEast,3,ZZ,99\n"
    "West,4,D4,50\nWest,4,D4,50\nWest,4,D5,50\nWest,4,D6,50\nWest,4,D7,50\nWest,4,C3,50\n"
    "West,5,F1,26\nWest,,A1,60\n,6,A1,60\nNA,7,A1,60\n"
)
SEGMENTS = (
    "Product Code,Segment\n"
    + "".join(f"{c},Seg 1-3\n" for c in ["A1", "A2", "A3", "C1", "C2", "D1", "D2", "D3", "F1"])
    + "".join(f"{c},Seg 4-6\n" for c in ["A4", "A5", "A6", "A7", "C3", "D4", "D5", "D6", "D7"])
)
BILLING_GOLDEN = (
    "Province,PatientID,AgeRangeID,Hospital,BillAmount\n"
    "AB,1,1,H1,\"1,000\"\nAB,1,1,H1,5000\nAB,2,5,H1,5000.50\nAB,3,8,H2,5001\nAB,4,6,H2,999.99\n"
    "ON,5,7,H3,9999\nON,6,9,H3,9999.50\nON,7,4,H3,\"10,000\"\nON,,5,H3,2000\nON,8,10,H3,3000\n"
    "ON,9,2,H3,unknown\n,10,5,H3,3000\n"
)
AGE_RANGES = "AgeRangeID,AgeRangeLabel\n" + "".join(
    f"{i},{'Child' if i <= 4 else 'Adult' if i <= 7 else 'Elderly'}\n" for i in range(1, 10)
)


def test_golden_billing_report_from_files(spark):
    files = files_frame(spark, {
        "landing/billing/golden.csv": BILLING_GOLDEN.encode(),
        "landing/lookups/age_ranges.csv": AGE_RANGES.encode(),
    })
    report = landing_jobs.billing_report_from_files(files)
    assert [tuple(r) for r in report.collect()] == [
        ("AB", "1.0-5k", 0, 2, 0, 2), ("AB", "2.5k-10k", 0, 0, 1, 1), ("AB", "3.10k +", 1, 0, 0, 1),
        ("AB", "Total", 1, 2, 1, 4), ("ON", "1.0-5k", 1, 0, 0, 1), ("ON", "2.5k-10k", 1, 0, 0, 1),
        ("ON", "3.10k +", 0, 1, 1, 2), ("ON", "Total", 2, 1, 1, 4), ("Grand Total", "Total", 3, 3, 2, 8),
    ]


def test_billing_gap_amounts_fall_to_top_band_and_closed_bands_fix_it(spark):
    bills = spark.createDataFrame(
        [("P", 6, "5000.50"), ("P", 6, "9,999.50"), ("P", 6, "10000")], "Province string, AgeRangeID bigint, BillAmount string")
    ages = spark.createDataFrame([(6, "Adult")], "AgeRangeID bigint, AgeRangeLabel string")
    gap = {r[1]: r[2] for r in billing.billing_report(bills, ages).collect() if r[0] == "P"}
    closed = {r[1]: r[2] for r in billing.billing_report_closed_bands(bills, ages).collect() if r[0] == "P"}
    assert gap == {"3.10k +": 3, "Total": 3}
    assert closed == {"2.5k-10k": 3, "Total": 3}


def test_csv_quoting_line_ends_and_null_tokens(spark):
    text = (
        'MARKET PLACE,Customer Site ID,Product Code,Equipment Rental Payment/Month,Notes\r\n'
        'EU,1,A1,"1,250.00","said ""hi"", then left"\r\n'
        '\r\n'
        'NA,2,A2, 25 ,"two\nlines"\r\n'
        'N/A,#N/A,null,,\r\n'
    )
    files = files_frame(spark, {"landing/rentals/x.CSV": text.encode()})
    got = [tuple(r) for r in landing_jobs.scan_rental_csv(files).orderBy("record").collect()]
    assert got == [
        ("landing/rentals/x.CSV", 1, "EU", "1", "A1", "1,250.00", 'said "hi", then left'),
        ("landing/rentals/x.CSV", 2, None, "2", "A2", " 25 ", "two\nlines"),
        ("landing/rentals/x.CSV", 3, None, None, None, None, None),
    ]


def _shared_string_workbook() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="Bills" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Target="worksheets/other.xml"/>'
                   '<Relationship Id="rId7" Target="/xl/worksheets/bills.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Province</t></si><si><r><t>Bill</t></r><r><t>Amount</t></r></si>'
                   "<si><t>Arvale</t></si><si><t>1,000.00</t></si></sst>")
        z.writestr("xl/worksheets/bills.xml", f"<worksheet {ns}><sheetData>"
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>5302.9200000000001</v></c></row>'
                   '<row r="3"><c r="A3" s="1"/></row>'
                   '<row r="5"><c r="B5" t="s"><v>3</v></c></row>'
                   '<row r="6"><c r="A6" t="inlineStr"><is><t>x</t></is></c><c r="B6"><v>1E-7</v></c></row>'
                   "</sheetData></worksheet>")
        z.writestr("xl/worksheets/other.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_rental_csv_scan_matches_plain_python_on_real_files(spark, sf_dir):
    table = pq.read_table(f"{sf_dir}/landing_files.parquet").to_pylist()
    expected = []
    for f in table:
        if f["path"].startswith("landing/rentals/") and f["path"].lower().endswith(".csv"):
            reader = csv.reader(io.StringIO(f["content"].decode("utf-8"), newline=""))
            next(reader)
            for n, rec in enumerate((r for r in reader if r), start=1):
                expected.append((f["path"], n, *[None if v in NULL_TOKENS else v for v in rec]))
    files = spark.read.parquet(f"{sf_dir}/landing_files.parquet")
    got = [tuple(r) for r in landing_jobs.scan_rental_csv(files).collect()]
    assert sorted(got, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))


def test_infer_types(spark):
    text = "i,d,b,s,e,c\n1,1.5,true,x,,\"1,000\"\n-2,inf,False,1,NA,2\n+3,2e3,TRUE,y,,3\n"
    files = files_frame(spark, {"q.csv": text.encode()})
    got = {r["column"]: r["inferred_type"] for r in landing_jobs.infer_landing_csv_types(files).collect()}
    assert got == {"i": "bigint", "d": "double", "b": "boolean", "s": "string", "e": "double", "c": "string"}


def test_header_check_flags_case_collisions(spark):
    files = files_frame(spark, {"l/a.csv": b"Site ID,site/id,Other\n1,2,3\n"})
    tables = {"t": spark.createDataFrame([(1,)], "`Rental Line` bigint")}
    got = {(r["source"], r["position"]): (r["name"], r["collides"]) for r in
           landing_jobs.header_normalization_check(tables, files).collect()}
    assert got == {
        ("t", 1): ("Rental_Line", False),
        ("l/a.csv", 1): ("Site_ID", True), ("l/a.csv", 2): ("site_id", True), ("l/a.csv", 3): ("Other", False),
    }


def test_billing_csv_scan_matches_plain_python_on_real_files(spark, sf_dir):
    expected = []
    for f in pq.read_table(f"{sf_dir}/landing_files.parquet").to_pylist():
        if f["path"].startswith("landing/billing/") and f["path"].lower().endswith(".csv"):
            reader = csv.reader(io.StringIO(f["content"].decode("utf-8"), newline=""))
            next(reader)
            for n, rec in enumerate((r for r in reader if r), start=1):
                p, pid, age, h, amt = [None if v in NULL_TOKENS else v for v in rec]
                expected.append((f["path"], n, p, pid, None if age is None else int(age), h, amt))
    files = spark.read.parquet(f"{sf_dir}/landing_files.parquet")
    got = [tuple(r) for r in landing_jobs.scan_billing_csv(files).collect()]
    assert sorted(got, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))


def test_combined_tables_keep_every_row(spark, sf_dir):
    files = spark.read.parquet(f"{sf_dir}/landing_files.parquet")
    rentals = rental.standard_rentals(spark.read.parquet(f"{sf_dir}/rental_units.parquet"))
    bills = spark.read.parquet(f"{sf_dir}/hospital_bills.parquet")
    combined = landing_jobs.combined_rental_units(rentals, files)
    assert combined.columns == rentals.columns
    assert combined.count() == rentals.count() + landing_jobs.scan_rental_csv(files).count()
    assert combined.filter("Rental_Line_ID IS NULL AND Loaded_At IS NULL").count() == landing_jobs.scan_rental_csv(files).count()
    all_bills = landing_jobs.combined_bills(bills, files)
    assert all_bills.columns == bills.columns
    records = landing_jobs.scan_billing_workbooks(files).count() + landing_jobs.scan_billing_csv(files).count()
    assert all_bills.count() == bills.count() + records
    assert dict(all_bills.dtypes)["AgeRangeID"] == "bigint" and dict(all_bills.dtypes)["BillAmount"] == "string"


def test_workbook_scan_matches_a_plain_xml_walk_on_real_files(spark, sf_dir):
    from xml.etree import ElementTree as ET

    ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"

    def cell_text(c, shared):
        kind = c.get("t")
        if kind == "inlineStr":
            return "".join(t.text or "" for t in c.iter(ns + "t"))
        v = c.find(ns + "v")
        if v is None:
            return None
        if kind == "s":
            return shared[int(v.text)]
        if kind in ("str", "e"):
            return v.text
        number = float(v.text)
        return str(int(number)) if number.is_integer() else repr(number)

    expected = []
    for f in pq.read_table(f"{sf_dir}/landing_files.parquet").to_pylist():
        if not f["path"].lower().endswith(".xlsx"):
            continue
        z = zipfile.ZipFile(io.BytesIO(f["content"]))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = ["".join(t.text or "" for t in si.iter(ns + "t"))
                      for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(ns + "si")]
        sheet = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
        rows = []
        for row in sheet.iter(ns + "row"):
            cells = {}
            for c in row.findall(ns + "c"):
                letters = "".join(ch for ch in c.get("r") if ch.isalpha())
                text = cell_text(c, shared)
                if text is not None:
                    cells[ord(letters) - ord("A")] = text
            if cells:
                rows.append((int(row.get("r")), cells))
        header = [rows[0][1][i] for i in range(len(rows[0][1]))]
        for number, cells in rows[1:]:
            rec = dict(zip(header, [cells.get(i) for i in range(len(header))]))
            age = rec["AgeRangeID"]
            expected.append((f["path"], number, rec["Province"], rec["PatientID"],
                             None if age is None else int(float(age)), rec["Hospital"], rec["BillAmount"]))
    files = spark.read.parquet(f"{sf_dir}/landing_files.parquet")
    got = [tuple(r) for r in landing_jobs.scan_billing_workbooks(files).collect()]
    assert expected and sorted(got, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))
