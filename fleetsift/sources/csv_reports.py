"""Read and write CSV reports with a lossless round trip.

The files are standard CSV with a header: quotes are escaped by doubling, null is an empty field
and an empty string is ``""``.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetsift.schema import Schema, to_ddl

# Quoted line breaks make a file unsplittable, so files are kept to a size that one task can read.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(writer: DataFrameWriter, path: str, compression: str = "none") -> None:
    writer = writer.option("compression", compression).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_report(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a report, naming its columns by position. A malformed line fails the job."""
    # Spark also reads `""` as null unless nullValue is a sentinel that never occurs in the data.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return spark.read.schema(to_ddl(schema)).options(**options).csv(path)
