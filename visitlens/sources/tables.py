"""Typed access to the input tables and the sinks between stages.

The visit log is read with a declared schema so that a file with a drifted type fails
at the scan, not deep inside a job. Lookups and labels are small tables read as they
are. Every reader is lazy: Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: the visit log, one row per (user, host, day, part of day, device, place)
VISITS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("visit_seq", T.LongType()),
    T.StructField("url_host", T.StringType()),
    T.StructField("request_cnt", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("part_of_day", T.StringType()),
    T.StructField("cpe_manufacturer_name", T.StringType()),
    T.StructField("cpe_model_name", T.StringType()),
    T.StructField("cpe_type_cd", T.StringType()),
    T.StructField("cpe_model_os_type", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

VISIT_COLUMNS = [f.name for f in VISITS_SCHEMA.fields]

#: names of the tables a full run reads, each stored as ``<name>.parquet`` in one folder
INPUT_TABLES = ("visits", "targets", "submit_ids", "city_population", "city_income",
                "region_income", "region_age", "tld_list")


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail early, with a readable message, when ``df`` lacks a column a job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
    return df


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Scan the visit log with its declared schema (Parquet file or folder of parts)."""
    return spark.read.schema(VISITS_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Scan a Parquet table such as labels, scoring ids or a stage output."""
    df = spark.read.parquet(path)
    if columns:
        require_columns(df, columns, path)
    return df


def read_tld_list(spark: SparkSession, path: str) -> DataFrame:
    """The raw known-domain list, one text line per row in a ``line`` column.

    A Parquet table with a ``line`` column is read as is; any other path is read as text.
    """
    if path.endswith(".parquet"):
        return require_columns(spark.read.parquet(path), ["line"], path).select("line")
    return spark.read.text(path).withColumnRenamed("value", "line")


#: how lookup files are written and read: every value in quotes, doubled inside, blanks and line
#: breaks kept, and null told apart from an empty text by a control character
LOOKUP_CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "\u0001",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_lookup_csv(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write a lookup as text with a header; any name comes back unchanged by :func:`read_lookup_csv`."""
    df.write.mode("overwrite").options(**LOOKUP_CSV, sep=sep, quoteAll=True, emptyValue="").csv(path)
    return path


def read_lookup_csv(spark: SparkSession, path: str, names=None, sep: str = ";") -> DataFrame:
    """A ``;``-separated lookup with a header, all columns as text; ``names`` renames them by position."""
    df = spark.read.options(**LOOKUP_CSV, sep=sep, multiLine=True, emptyValue="").csv(path)
    if names:
        if len(names) != len(df.columns):
            raise ValueError(f"{path}: expected {len(names)} columns, found {len(df.columns)}")
        df = df.toDF(*names)
    return df


def load_inputs(spark: SparkSession, folder: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    """Lazily open each named table stored as ``<folder>/<name>.parquet``."""
    tables = {}
    for name in names:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        if name == "visits":
            tables[name] = read_visits(spark, path)
        elif name == "tld_list":
            tables[name] = read_tld_list(spark, path)
        else:
            tables[name] = read_table(spark, path)
    return tables


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Overwrite a stage's Parquet output and return its path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_predictions_csv(df: DataFrame, path: str) -> str:
    """Write predictions as CSV with a header and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_predictions_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read predictions written by :func:`write_predictions_csv` with an explicit schema."""
    return spark.read.option("header", True).schema(schema).csv(path)
