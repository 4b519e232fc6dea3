"""Parse daily exploit-probability (EPSS) scores from raw CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.arrays import evaluate_once
from fleetsift.functions.text import strip
from fleetsift.normalize.rejects import to_rejects
from fleetsift.operators.dedupe import deduplicate_by_arrival
from fleetsift.operators.joins import lookup

EXPLOIT_SCORES_SCHEMA = {
    "score_date": "date",
    "cve": "string",
    "epss": "double",
    "percentile": "double",
}
SCORE_DOWNLOADS_SCHEMA = {
    "score_date": "date",
    "fetched_at": "timestamp_ntz",
    "line_count": "bigint",
}

CSV_HEADER = "cve,epss,percentile"

_UNSIGNED_NUMBER_PATTERN = r"\s*(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*"
_SCORE_LINE_PATTERN = (
    rf"\A(?!#)\s*[^\s,][^,]*,{_UNSIGNED_NUMBER_PATTERN},{_UNSIGNED_NUMBER_PATTERN}\z"
)


def _parse_score_date() -> Column:
    score_date = F.regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    return F.when(F.year(score_date) > 0, score_date)


def _parse_score_lines(lines: DataFrame) -> DataFrame:
    """Add the score date, the three parsed CSV fields and an ``is_score`` validity flag."""
    line = F.col("line_text")
    fields = F.when(line.rlike(_SCORE_LINE_PATTERN), F.split(line, ","))
    parsed_columns = evaluate_once(score_date=_parse_score_date(), fields=fields)
    cve, epss, percentile = (F.col("fields")[index] for index in range(3))
    numeric_columns = {
        "epss": epss.cast("double"),
        "percentile": percentile.cast("double"),
    }
    is_score = F.isnotnull("fields") & (F.greatest(*numeric_columns.values()) <= 1)
    return lines.select("*", parsed_columns).withColumns(
        {"cve": strip(cve), **numeric_columns, "is_score": is_score}
    )


def get_latest_downloads(lines: DataFrame) -> DataFrame:
    """Return the fetch time and line count of the latest download for each score date."""
    downloads = (
        lines.groupBy("file_name", "fetched_at")
        .count()
        .groupBy(_parse_score_date().alias("score_date"), "fetched_at")
        .agg(F.sum("count").alias("line_count"))
    )
    latest_downloads = downloads.groupBy("score_date").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("line_count", "fetched_at").alias("line_count"),
    )
    return latest_downloads.filter(F.isnotnull("score_date"))


def exploit_scores(lines: DataFrame, downloads: DataFrame | None = None) -> DataFrame:
    """Return one score per date and CVE from ``downloads`` (default: the latest for each date)."""
    downloads = get_latest_downloads(lines) if downloads is None else downloads
    scores = _parse_score_lines(lines).filter("is_score")
    selected_scores = lookup(
        scores, downloads, ["score_date", "fetched_at"], "left_semi"
    )
    return deduplicate_by_arrival(selected_scores, "score_date", "cve").select(
        *EXPLOIT_SCORES_SCHEMA
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejects for undated or malformed lines, ignoring comments, headers and blank lines."""
    line = F.col("line_text")
    is_ignored = line.startswith("#") | strip(line).isin("", CSV_HEADER)
    reason = F.when(F.isnull("score_date"), "no date in file name").when(
        ~F.col("is_score"), "malformed line"
    )
    invalid_lines = _parse_score_lines(lines.filter(~is_ignored)).filter(
        reason.isNotNull()
    )
    record = F.to_json(F.struct("file_name", "line_text"))
    return to_rejects(
        invalid_lines.withColumnRenamed("fetched_at", "run_at"), reason, record
    )
