"""SparkSession builder with recommended settings. The jobs also work with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "fleetsift") -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
