"""Downloaded exploit-score files, such as ``scores-2024-01-30.csv.gz``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.functions.times import from_epoch_ms


def read_score_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the gzip CSV files under ``path`` into the ``score_lines`` feed schema.

    A file's modification time is used as its download time. Gzip is not splittable, so a single
    task reads each file and ``seq`` increases with the line number.
    """
    lines_df = spark.read.text(
        path, pathGlobFilter="*.csv.gz", recursiveFileLookup=True
    )
    return lines_df.select(
        F.monotonically_increasing_id().alias("seq"),
        from_epoch_ms(F.unix_millis("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        "_metadata.file_name",
        F.col("value").alias("line_text"),
    )
