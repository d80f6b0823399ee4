"""Reading report inputs from files by suffix: CSV, Parquet and Excel workbooks.

``read_file`` chooses the reader from the lower-cased last suffix of the path
(``x.CSV`` is CSV, ``x.csv.gz`` is refused) and returns a lazy DataFrame:

* CSV goes through Spark's CSV source (splittable unless ``multiline``) with
  RFC 4180 quoting; every field is read as text, fields equal to a null token
  become NULL, and column types come from a declared schema or from one
  aggregate pass of inference (bigint, double, boolean, else string);
* Parquet goes through Spark's Parquet source;
* workbooks are read with ``binaryFile`` and decoded on executors, one sheet
  per file, then typed like CSV.

``load_files`` reads several files of mixed formats as named tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.amounts import DECIMAL_OR_INFINITY_PATTERN
from rollbook.functions.names import NULL_TOKENS
from rollbook.functions.times import serial_time
from rollbook.operators.relational import col
from rollbook.sources import landing
from rollbook.sources.landing import BOOLEAN_WORDS, INTEGER_PATTERN
from rollbook.sources.raw_files import check_readable



def _join(base_dir: str | None, name: str) -> str:
    return name if base_dir is None else f"{base_dir.rstrip('/')}/{name}"


def null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Every text field exactly equal to a token becomes NULL."""
    tokens = list(tokens)
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        out.append(F.when(~c.isin(tokens), c).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    return df.select(*out)


def inferred_types(df: DataFrame) -> dict[str, str]:
    """Type of every text column from one aggregate pass over its non-null values.

    'bigint' when all are integers within 64 bits, else 'double' when all are
    decimal numbers or infinities, else 'boolean' for True/False words, else
    'string'; a column without any value is 'double'.  Columns that are not
    text keep their type.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for i, name in enumerate(text):
        v = col(name)
        present = v.isNotNull()
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.bool_and(F.when(present, v.rlike(INTEGER_PATTERN) & v.try_cast(T.LongType()).isNotNull())).alias(f"i{i}"),
            F.bool_and(F.when(present, v.rlike(DECIMAL_OR_INFINITY_PATTERN))).alias(f"d{i}"),
            F.bool_and(F.when(present, v.isin(list(BOOLEAN_WORDS)))).alias(f"b{i}"),
        ]
    flags = df.agg(*aggs).first()
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for i, name in enumerate(text):
        if flags[f"n{i}"] == 0:
            types[name] = "double"
        elif flags[f"i{i}"]:
            types[name] = "bigint"
        elif flags[f"d{i}"]:
            types[name] = "double"
        elif flags[f"b{i}"]:
            types[name] = "boolean"
    return types


def apply_types(df: DataFrame, types: dict[str, str] | T.StructType) -> DataFrame:
    """Cast columns to the given types; values that do not fit become NULL.

    Booleans accept only the True/False words, so '1' or 'yes' become NULL.
    """
    if isinstance(types, T.StructType):
        types = {f.name: f.dataType.simpleString() for f in types.fields}
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        target = types.get(f.name)
        if target is None or target == f.dataType.simpleString():
            out.append(c)
        elif target == "boolean" and isinstance(f.dataType, T.StringType):
            out.append(F.when(c.isin(list(BOOLEAN_WORDS)), F.lower(c) == F.lit("true")).alias(f.name))
        else:
            out.append(c.try_cast(target).alias(f.name))
    return df.select(*out)


def _typed(df: DataFrame, schema, columns, infer: bool) -> DataFrame:
    if columns is not None:
        df = df.select(*[col(c) for c in columns])
    if schema is not None:
        return apply_types(df, schema)
    if infer:
        return apply_types(df, inferred_types(df))
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
    multiline: bool = False,
    na_values: Iterable[str] = NULL_TOKENS,
    schema: T.StructType | dict[str, str] | None = None,
    columns: Sequence[str] | None = None,
    infer: bool = True,
) -> DataFrame:
    """CSV files as text, null tokens applied, then typed by ``schema`` or by inference.

    ``multiline`` allows quoted line breaks at the cost of reading each file in
    one task.
    """
    raw = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )
    return _typed(null_tokens(raw, na_values), schema, columns, infer)


def read_workbooks(
    spark: SparkSession,
    path: str,
    *,
    sheet_name: str | None = None,
    schema: T.StructType | dict[str, str] | None = None,
    columns: Sequence[str] | None = None,
    infer: bool = True,
) -> DataFrame:
    """Records of one sheet (the first, or ``sheet_name``) of every workbook at ``path``.

    The columns are those of all header rows, in the order in which they first
    appear by path; a workbook without a column has nulls there.  A column whose cells are all
    dates is a date column, or a timestamp when some have a clock time; beside other values dates
    are text.  A declared date column also reads plain numbers as day numbers.
    """
    files = spark.read.format("binaryFile").load(path)
    files = files.select("path", "content")
    inferring = schema is None and infer
    headers = landing.sheet_columns(files, sheet_name=sheet_name) if inferring else landing.file_headers(files, sheet_name=sheet_name).withColumn("kind", F.lit(None))
    kinds = [F.bool_or(F.col("kind") == k).alias(k) for k in ("text", "timestamp_ntz", "date")]
    found = headers.groupBy("raw_name").agg(F.min(F.struct("path", "position")).alias("first"), *kinds).orderBy("first").collect()
    if not found:
        return spark.createDataFrame([], T.StructType([]))
    names = [row["raw_name"] for row in found]
    records = landing.scan_workbook_files(files, names, sheet_name=sheet_name, normalize=False).drop("path", "row")
    if inferring:
        dates = {row["raw_name"]: "timestamp_ntz" if row["timestamp_ntz"] else "date" for row in found if not row["text"] and (row["date"] or row["timestamp_ntz"])}
        return _typed(apply_types(records, dates), schema, columns, infer)
    types = {f.name: f.dataType.simpleString() for f in schema} if isinstance(schema, T.StructType) else schema or {}
    for name in [n for n in records.columns if types.get(n) in ("date", "timestamp", "timestamp_ntz")]:
        number = col(name).try_cast("double")
        records = records.withColumn(name, F.when(number.isNotNull(), serial_time(number)).otherwise(col(name)))
    return _typed(records, schema, columns, infer)


def read_parquet(spark: SparkSession, path: str, *, columns: Sequence[str] | None = None) -> DataFrame:
    """A Parquet table, or only some of its columns."""
    df = spark.read.parquet(path)
    return df.select(*[col(c) for c in columns]) if columns else df


def read_file(spark: SparkSession, path: str, *, base_dir: str | None = None, **options) -> DataFrame:
    """Read ``path`` with the reader its lower-cased last suffix names.

    Raises :class:`~rollbook.sources.raw_files.RejectedFileError` (a
    ``ValueError``) naming the file for any other suffix.  CSV options:
    ``sep``, ``encoding``, ``header``, ``multiline``, ``na_values``, ``schema``,
    ``columns``, ``infer``; workbook options: ``sheet_name``, ``schema``,
    ``columns``, ``infer``; Parquet: ``columns``.  An option that the file's reader doesn't know is an error.
    """
    full = _join(base_dir, path)
    fmt = check_readable(path)
    if fmt == "csv":
        return read_csv(spark, full, **options)
    if fmt == "xlsx":
        return read_workbooks(spark, full, **options)
    return read_parquet(spark, full, **options)


def load_files(
    spark: SparkSession, *names: str, base_dir: str | None = None, register_views: bool = False, **options
) -> dict[str, DataFrame]:
    """Several files of mixed formats as named tables, keyed by the names given, in order.

    ``options`` go to every CSV and workbook reader that knows them (for instance
    ``na_values``); an option that none of them knows is an error.
    """
    readers = {
        "csv": {"na_values", "sep", "encoding", "header", "multiline", "schema", "columns", "infer"},
        "xlsx": {"sheet_name", "schema", "columns", "infer"},
    }
    if unknown := options.keys() - set().union(*readers.values()):
        raise ValueError(f"unknown reader options: {', '.join(sorted(unknown))}")
    tables = {}
    for name in names:
        fmt = check_readable(name)
        allowed = readers.get(fmt, {"columns"})
        tables[name] = read_file(spark, name, base_dir=base_dir, **{k: v for k, v in options.items() if k in allowed})
    if register_views:
        views = landing.view_names(tables)
        for name, df in tables.items():
            df.createOrReplaceTempView(f"`{views[name]}`")
    return tables
