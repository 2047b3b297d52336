"""Reader and writer options that round-trip every value losslessly."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# RFC 4180 quoting. A fixed record separator stops the parser from rewriting line breaks inside quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
}

# In a single-column CSV, a null written as an empty field would produce a blank line, which readers skip.
_SINGLE_COLUMN_NULL_MARKER = r"\N"


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    return (
        writer.option("nullValue", _SINGLE_COLUMN_NULL_MARKER)
        if len(df.columns) == 1
        else writer
    )


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType
) -> DataFrameReader:
    reader = spark.read.format(file_format).schema(schema).option("mode", "FAILFAST")
    if file_format != "csv":
        return reader
    # Nulls are written as empty fields and empty strings as "". Spark only distinguishes them with a non-empty null
    # marker, and a random marker cannot collide with real data. Files without string columns stay splittable.
    null_marker = _SINGLE_COLUMN_NULL_MARKER if len(schema) == 1 else uuid.uuid4().hex
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return reader.options(
        **_CSV_OPTIONS, nullValue=null_marker, multiLine=has_string_columns
    )
