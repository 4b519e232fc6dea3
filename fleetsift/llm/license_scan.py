"""Detect license notices anywhere in a text, using only built-in Spark functions.

Texts are split into overlapping windows, and MinHash LSH retrieves candidate templates for each
window. Candidates are verified by containment: the fraction of the template's shingles that occur
in the window.

Templates vary widely in length, so each has its own stride: its number of shingle positions,
rounded up to a power of two. Windows start at every stride and are three strides long, so one of
them contains the entire notice even if insertions have doubled its length. Shingles that occur in
no template are excluded from a window's sketch, since they can only reduce recall.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.llm.banding import LSHBanding, tune_banding
from fleetsift.llm.corpus import text_digest, merge_overlapping_spans, text_or_empty
from fleetsift.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from fleetsift.operators.joins import lookup
from fleetsift.schema import create_literal_df
from fleetsift.storage.folders import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75
MAX_MISS_RATE = 1e-6
MAX_BANDS = 512

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_STRIDES_PER_WINDOW = 3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    max_miss_rate: float = MAX_MISS_RATE,
) -> DataFrame:
    """Detect license notices and return ``doc_id, licenses, notices`` for every row.

    Words are case-insensitive runs of letters and digits. A template with fewer than
    ``shingle_words`` words is a single shingle. A window matches a template if it contains at least
    ``min_containment`` of its shingles, with a false negative rate of at most ``max_miss_rate``.
    Overlapping matches are ranked by containment, then number of shared shingles, then license
    name, and the highest is kept. Each notice has ``start`` and ``end`` (zero-based word offsets),
    ``license`` and ``containment``. ``licenses`` lists the distinct license names in sorted order.

    Null and empty texts have no notices, and templates without words match nothing. Duplicate
    texts get the same result regardless of id. Long texts are not truncated, other columns are
    ignored, and empty input gives an empty result.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    library = _build_template_library(docs.sparkSession, templates, shingle_words)
    banding_params = _build_banding_params(library, min_containment, max_miss_rate)
    windows = materialize(
        _build_windows(_find_template_shingles(docs, library), banding_params),
        "license-windows",
    )
    candidates = _find_candidates(
        windows, library.join(F.broadcast(banding_params), ["width", "stride"])
    )
    notices = _select_best_notices(
        _verify_candidates(candidates, windows, library, min_containment)
    )
    doc_notices = lookup(
        docs.select("doc_id", text_digest()), notices, ["digest"], "left"
    )
    doc_notices = doc_notices.withColumn("notices", F.coalesce("notices", F.array()))
    licenses = F.sort_array(F.array_distinct("notices.license"))
    return doc_notices.select("doc_id", licenses.alias("licenses"), "notices")


def tune_window_banding(
    stride: int, n_shingles: int, min_containment: float, max_miss_rate: float
) -> LSHBanding:
    """Tune LSH banding for the minimum Jaccard similarity of a window and a matching template."""
    min_shared = min_containment * n_shingles
    min_similarity = min_shared / (
        _STRIDES_PER_WINDOW * stride + n_shingles - min_shared
    )
    return tune_banding(min_similarity, max_miss_rate, MAX_BANDS)


def _tokenize_text() -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+"), ""
    ).alias("words")


def _shingle_at(pos: Column, width: Column | int) -> Column:
    return F.array_join(F.slice("words", pos + 1, width), " ")


def _build_template_library(
    spark: SparkSession, templates: Sequence[LicenseTemplate], shingle_words: int
) -> DataFrame:
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    last_pos = F.size("words") - F.col("width")
    shingles = F.transform(
        F.sequence(F.lit(0), last_pos), lambda pos: _shingle_at(pos, F.col("width"))
    )
    return (
        create_literal_df(
            spark, {"template": "int", "license": "string", "text": "string"}, rows
        )
        .select("template", "license", _tokenize_text())
        .filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn("stride", F.pow(2, F.ceil(F.log2(last_pos + 1))).cast("int"))
        .withColumn("shingles", F.array_distinct(shingles))
    )


def _build_banding_params(
    library: DataFrame, min_containment: float, max_miss_rate: float
) -> DataFrame:
    """Return LSH parameters per width and stride, tuned for the smallest template in each group."""
    rows = []
    min_sizes = library.groupBy("width", "stride").agg(F.min(F.size("shingles")))
    for width, stride, n_shingles in min_sizes.collect():
        banding = tune_window_banding(
            stride, n_shingles, min_containment, max_miss_rate
        )
        rows.append(
            (
                width,
                stride,
                int(min_containment * n_shingles),
                banding.bands,
                banding.rows,
            )
        )
    schema = dict.fromkeys(["width", "stride", "least_shared", "bands", "rows"], "int")
    return create_literal_df(library.sparkSession, schema, rows)


def _find_template_shingles(docs: DataFrame, library: DataFrame) -> DataFrame:
    """Return ``digest, at, shingle, width, stride`` for each occurrence of a template shingle."""
    templates = library.select("width", "words").collect()
    widths = sorted({row.width for row in templates}) or [1]
    vocabulary = sorted({word for row in templates for word in row.words})

    def build_shingles(word: Column, pos: Column) -> Column:
        # The vocabulary check filters out most positions before any shingle string is built.
        vocabulary_checks = (
            F.get("words", pos + offset).isin(vocabulary)
            for offset in range(1, widths[0])
        )
        shingles = (
            F.struct(pos.alias("at"), _shingle_at(pos, w).alias("shingle"))
            for w in widths
        )
        return F.when(
            reduce(and_, vocabulary_checks, word.isin(vocabulary)), F.array(*shingles)
        )

    template_shingles = library.select(
        F.explode("shingles").alias("shingle"), "width", "stride"
    ).distinct()
    return (
        docs.select(text_digest(), _tokenize_text())
        .select(
            "digest",
            F.inline(F.flatten(F.array_compact(F.transform("words", build_shingles)))),
        )
        .join(F.broadcast(template_shingles), "shingle")
    )


def _build_windows(shingles: DataFrame, banding_params: DataFrame) -> DataFrame:
    last_window = F.floor(F.col("at") / F.col("stride"))
    window_ids = F.sequence(
        F.greatest(last_window - (_STRIDES_PER_WINDOW - 1), F.lit(0)), last_window
    )
    return (
        shingles.withColumn("window", F.explode(window_ids))
        .groupBy("digest", "width", "stride", "window")
        .agg(F.collect_set(F.struct("at", "shingle")).alias("places"))
        .withColumn("shingles", F.sort_array(F.array_distinct("places.shingle")))
        .join(F.broadcast(banding_params), ["width", "stride"])
        .filter(F.size("shingles") >= F.col("least_shared"))
    )


def _lsh_buckets() -> Column:
    """Return one LSH bucket hash per band of the MinHash signature of ``shingles``."""

    def hash_band(band: Column) -> Column:
        def min_hash(row: Column) -> Column:
            return F.array_min(
                F.transform("shingles", lambda shingle: F.xxhash64(band, row, shingle))
            )

        return F.xxhash64(
            "width", "stride", F.transform(F.sequence(F.lit(1), "rows"), min_hash)
        )

    return F.explode(F.transform(F.sequence(F.lit(1), "bands"), hash_band)).alias(
        "bucket"
    )


def _find_candidates(windows: DataFrame, library: DataFrame) -> DataFrame:
    """Return the templates that share an LSH bucket with each shingle set.

    Windows are deduplicated first so that identical ones are sketched only once.
    """
    return (
        windows.select("width", "stride", "bands", "rows", "shingles")
        .distinct()
        .select("stride", "shingles", _lsh_buckets())
        .join(F.broadcast(library.select("template", _lsh_buckets())), "bucket")
        .drop("bucket")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame,
    windows: DataFrame,
    library: DataFrame,
    min_containment: float,
) -> DataFrame:
    templates = library.select("template", "license", F.col("shingles").alias("wanted"))
    matches = (
        candidates.join(F.broadcast(templates), "template")
        .withColumn("shared", F.array_intersect("wanted", "shingles"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .filter(F.col("containment") >= min_containment)
        .drop("wanted")
    )
    occurrences = F.filter(
        "places", lambda occurrence: F.array_contains("shared", occurrence["shingle"])
    )
    matched_windows = lookup(windows, matches, ["stride", "shingles"])
    return matched_windows.withColumn("places", F.sort_array(occurrences))


def _select_best_notices(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches into notices, each attributed to its highest-ranked template."""

    def build_span(occurrence: Column, index: Column) -> Column:
        # Extend the span across an edit if the next shingle also comes later in the template.
        # The end is inclusive so that adjacent, non-overlapping notices are not merged.
        next_occurrence = F.get("places", index + 1)
        template_pos, next_template_pos = (
            F.array_position("shared", x["shingle"])
            for x in (occurrence, next_occurrence)
        )
        end = F.greatest(
            occurrence["at"] + F.col("width") - 1,
            F.when(next_template_pos > template_pos, next_occurrence["at"]),
        )
        return F.struct(occurrence["at"].alias("start"), end.alias("end"))

    rank_key = F.struct("containment", F.size("shared").alias("n_shared"), "license")
    spans = matches.select(
        "digest", F.inline(F.transform("places", build_span)), rank_key.alias("merit")
    )
    notice = F.struct(
        "start", (F.col("end") + 1).alias("end"), "best.license", "best.containment"
    )
    return (
        merge_overlapping_spans(spans, F.max("merit").alias("best"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
