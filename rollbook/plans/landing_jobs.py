"""Jobs over the landing folder: raw exports and workbooks turned into tables and reports.

Rental CSV exports land under ``landing/rentals/``, billing workbooks and CSV
exports under ``landing/billing/`` and the lookups under ``landing/lookups/``.
These jobs decode them on executors, stack them with the warehouse tables by
column name, and rebuild the billing report straight from the files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.amounts import parse_amount
from rollbook.operators.relational import col, union_by_name
from rollbook.plans import billing, rental
from rollbook.sources import landing

RENTAL_FOLDER = "landing/rentals/"
BILLING_FOLDER = "landing/billing/"
AGE_LOOKUP_FILE = "landing/lookups/age_ranges.csv"
SEGMENT_LOOKUP_FILE = "landing/lookups/segments.csv"

# Normalised header of the rental CSV exports.
RENTAL_CSV_COLUMNS = ("MARKET_PLACE", "Customer_Site_ID", "Product_Code", "Equipment_Rental_Payment_Month", "Notes")
# Header of the billing workbooks and billing CSV exports.
BILL_FILE_COLUMNS = ("Province", "PatientID", "AgeRangeID", "Hospital", "BillAmount")



def _with_integer_age(df: DataFrame) -> DataFrame:
    return df.withColumn("AgeRangeID", col("AgeRangeID").try_cast(T.LongType()))


def scan_rental_csv(files: DataFrame, folder: str = RENTAL_FOLDER) -> DataFrame:
    """Records of the rental CSV exports: path, record and the five export fields as text."""
    return landing.scan_csv_files(landing.in_folder(files, folder, ["csv"]), RENTAL_CSV_COLUMNS)


def scan_billing_csv(files: DataFrame, folder: str = BILLING_FOLDER) -> DataFrame:
    """Records of the billing CSV exports, with an integer age range id."""
    return _with_integer_age(landing.scan_csv_files(landing.in_folder(files, folder, ["csv"]), BILL_FILE_COLUMNS))


def scan_billing_workbooks(files: DataFrame, folder: str = "") -> DataFrame:
    """Bill rows of the first sheet of every workbook, with an integer age range id."""
    return _with_integer_age(landing.scan_workbook_files(landing.in_folder(files, folder, ["xlsx"]), BILL_FILE_COLUMNS))


def combined_rental_units(rentals: DataFrame, files: DataFrame) -> DataFrame:
    """Rental table rows and CSV export records stacked by column name; absent columns NULL."""
    records = scan_rental_csv(files).drop("path", "record")
    return union_by_name(rentals, records)


def combined_bills(bills: DataFrame, files: DataFrame) -> DataFrame:
    """Bill table rows, workbook records and CSV export records stacked by column name.

    Every workbook and the CSV exports under the billing folder are decoded in
    one pass over the files.
    """
    fmt = landing.file_format(F.col("path"))
    wanted = (fmt == "xlsx") | ((fmt == "csv") & F.col("path").startswith(BILLING_FOLDER))
    records = landing.scan_record_files(files.filter(wanted), BILL_FILE_COLUMNS)
    return union_by_name(bills, _with_integer_age(records.drop("path", "record")))


def bill_file_records(files: DataFrame, folder: str = BILLING_FOLDER) -> DataFrame:
    """Bill records of every workbook and CSV export under ``folder``, aligned by column name.

    Both formats are decoded in one pass over the files.
    """
    records = landing.scan_record_files(landing.in_folder(files, folder, ["csv", "xlsx"]), BILL_FILE_COLUMNS)
    return _with_integer_age(records.drop("path", "record"))


def age_lookup_from_file(files: DataFrame, path: str = AGE_LOOKUP_FILE) -> DataFrame:
    """The age range lookup CSV of the landing folder, with an integer id."""
    one = files.filter(F.col("path") == path)
    return _with_integer_age(landing.scan_csv_files(one, ["AgeRangeID", "AgeRangeLabel"])).drop("path", "record")


def billing_report_from_files(files: DataFrame) -> DataFrame:
    """The billing report built from the landing folder's billing files and age lookup file."""
    return billing.billing_report(bill_file_records(files), age_lookup_from_file(files))


def segment_lookup_from_file(files: DataFrame, path: str = SEGMENT_LOOKUP_FILE) -> DataFrame:
    """The product segment lookup CSV of the landing folder."""
    one = files.filter(F.col("path") == path)
    return landing.scan_csv_files(one, [rental.PRODUCT, rental.SEGMENT]).drop("path", "record")


def rental_report_from_files(files: DataFrame) -> DataFrame:
    """The rental report built from the landing folder's rental CSV exports and segment lookup file."""
    rentals = scan_rental_csv(files).drop("path", "record")
    return rental.rental_report(rentals, segment_lookup_from_file(files))


def ingest_landing_files(files: DataFrame, folder: str) -> DataFrame:
    """Load every landing file as a named table and report what each gave.

    Files are decoded once, into ``folder``, and each can then be queried with SQL as a view under its
    table name (see :func:`rollbook.sources.landing.named_tables`).  The report has one row per
    file: reader format or 'rejected', records, header fields and table name.  What was refused, and
    why, stays in the stored table: :func:`rollbook.sources.landing.refusals`.
    """
    stored = landing.store_records(files, folder)
    for name, table in landing.named_tables(stored):
        table.createOrReplaceTempView(f"`{name}`")
    return landing.ingest_report(stored)


ACCEPTED, REFUSED = "accepted", "refused"


def partner_rental_intake(files: DataFrame, folder: str) -> DataFrame:
    """Rental exports of partner companies as one table, whatever their format.

    Each CSV file is read in its own dialect: the columns ``separator``, ``encoding`` and ``null_tokens`` of
    ``files``.  All files are decoded in one pass and written under ``folder``, the records
    apart from the files that gave none (:func:`refused_partner_files`).  Returned are the stored records with
    the day of rental start and the amount as a number.
    """
    columns = (rental.MARKET_PLACE, rental.SITE, rental.PRODUCT, rental.START, rental.PAYMENT)
    united = landing.unite_files(files, columns, days=[rental.START])
    amount = parse_amount(col(rental.PAYMENT)).alias("amount")
    outcome = F.when(F.col("refusal").isNull(), ACCEPTED).otherwise(REFUSED).alias("outcome")
    intake = united.select("path", "record", *map(col, columns[:-1]), amount, "refusal", outcome)
    intake.write.partitionBy("outcome").parquet(folder)
    return _intake(files.sparkSession, folder, intake.schema, ACCEPTED).drop("refusal")


def refused_partner_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``refusal`` of each file that an intake into ``folder`` could not read."""
    schema = T.StructType.fromDDL("path string, refusal string, outcome string")
    return _intake(spark, folder, schema, REFUSED)


def _intake(spark: SparkSession, folder: str, schema: T.StructType, outcome: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).where(F.col("outcome") == outcome).drop("outcome")


def header_normalization_check(tables: Mapping[str, DataFrame], files: DataFrame) -> DataFrame:
    """Every input column with its normalised name, flagging names that collide (case ignored).

    ``tables`` are named tables whose columns come from their schemas; landing
    CSV and workbook files contribute their header fields, decoded on executors.
    """
    spark = files.sparkSession
    schema_rows = [
        (source, i, name) for source, df in tables.items() for i, name in enumerate(df.columns, start=1)
    ]
    table_columns = spark.createDataFrame(schema_rows, "source string, position bigint, raw_name string")
    file_columns = landing.file_headers(landing.in_folder(files, "", ["csv", "xlsx"])).withColumnRenamed("path", "source")
    columns = table_columns.unionByName(file_columns)
    normalised = F.regexp_replace(F.col("raw_name"), "[ /]", "_")
    named = columns.select("source", "position", "raw_name", normalised.alias("name"))
    same_name = Window.partitionBy("source", F.lower("name"))
    return named.withColumn("collides", F.count("*").over(same_name) > 1)


def infer_landing_csv_types(files: DataFrame) -> DataFrame:
    """Inferred type of every column of every landing CSV: bigint, double, boolean or string.

    A column has the narrowest type all of its non-null fields fit; without any non-null
    field it is double.
    """
    return landing.csv_column_types(landing.in_folder(files, "", ["csv"]))
