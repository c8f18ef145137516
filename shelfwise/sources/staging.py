"""Staging CSV: details rows appended as CSV files with a header and a UTF-8 byte order mark.

Text must survive the round trip exactly: ``N/A``, empty text, leading and trailing spaces,
quotes, commas, line breaks and non-ASCII characters. The writer therefore keeps white space
(Spark trims it by default), doubles quotes, and quotes every value containing a delimiter or
line break; the reader uses a declared schema, multi-line records, and turns the CSV reader's
nulls back into empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import STAGED_SCHEMA

BOM = "﻿"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_staging_csv(details: DataFrame, path: str) -> None:
    """Append ``details`` to the staging folder; each part file starts with BOM + header.

    The BOM rides on the first column name, so every part file written has it before its
    header, as a UTF-8 file with signature does.
    """
    first = details.columns[0]
    out = details.withColumnRenamed(first, BOM + first)
    out.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_staging_csv(spark: SparkSession, path: str, schema=STAGED_SCHEMA) -> DataFrame:
    """Read staging files back with the declared schema; no value becomes null or trimmed."""
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).option("enforceSchema", "true").csv(path)
    text_cols = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text_cols else F.col(c) for c in df.columns])
