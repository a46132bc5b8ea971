"""Writers: Parquet tables, CSV exports and JSON documents, always replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def write_table(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return the rows written."""
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def plain_double(name: str):
    """The shortest decimal text of a double, without an exponent."""
    text = F.col(name).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,15)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text).alias(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path``: header line, nulls as empty fields, quoted as needed."""
    df = df.select(*[plain_double(name) if kind == "double" else F.col(name) for name, kind in df.dtypes])
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder with a header, every column as text and empty fields as null."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with JSON lines, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").json(path)


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)
