"""Table snapshots as CSV files, and nested columns stored as JSON text.

Snapshots carry a header row, write nulls as empty fields and timestamps as
ISO-8601 instants in UTC; reading accepts both ``+00:00`` and ``Z`` offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Quotes are doubled, and outer spaces and line breaks of a text are kept.
EXACT_TEXT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
}
# A text may hold line breaks, so a file is read in one piece; this bounds its size.
FILE_ROWS = 1_000_000


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write a table snapshot as CSV with a header; nulls become empty fields."""
    (
        df.write.mode("overwrite")
        .options(**EXACT_TEXT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("emptyValue", "")
        .option("maxRecordsPerFile", FILE_ROWS)
        .csv(path)
    )


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV snapshot with a known schema; empty fields are null, both UTC offset spellings parse."""
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.options(**EXACT_TEXT).option("multiLine", True).schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.to_timestamp(F.regexp_replace(c, r"Z$", "+00:00"))
        elif not isinstance(f.dataType, StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def nested_to_json(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Store nested map, array or struct columns as JSON text."""
    return df.withColumns({c: F.to_json(F.col(c)) for c in cols})


def json_to_variant(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read JSON text columns back as variants; malformed text is kept as a variant string of itself."""

    def as_text(c):
        return F.try_variant_get(F.try_parse_json(F.to_json(F.array(F.col(c)))), "$[0]", "variant")

    return df.withColumns({c: F.coalesce(F.try_parse_json(F.col(c)), as_text(c)) for c in cols})
