"""Filter URLs by allow/block rules and a domain blocklist, without joining either to the pages.

All rules and blocklisted domains are keys in a single Bloom filter cascade. The cascade is built
against every lookup key in the corpus, so its results are exact. Only built-in Spark functions
are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.bloom_cascade import BloomCascade, build_bloom_cascade
from fleetsift.llm.corpus import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a domain as adult content, gambling, pill sales, advertising or spam.
BLOCKLIST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

# The ``kind`` of blocklist entries. Rule entries use their verdict as their ``kind``.
_BLOCKLIST_KIND = "listed"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lowercase."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def build_keyword_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Build a ``domain`` blocklist from keywords, for use when no curated list is available.

    A keyword must match the domain's first label or a hyphen-delimited part of it. Subdomains of a
    flagged domain are not listed separately.
    """
    keyword_array = F.lit(list(keywords)).cast("array<string>")
    labels = F.reverse(F.split("host", r"\."))
    flags = F.transform(
        labels, lambda label: F.arrays_overlap(F.split(label, "-"), keyword_array)
    )
    n_labels = F.array_position(flags, True).cast("int")
    domain = F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)
    hosts = pages.select(url_host(text_or_empty("url")).alias("host"))
    return hosts.select(domain.alias("domain")).filter(F.col("domain") != "").distinct()


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame
) -> DataFrame:
    """Evaluate each URL and return ``page_id, host, path, rule, verdict, listed_domain`` per row.

    ``rules`` has the columns ``host, path, verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match takes precedence, with ties
    broken by the longer host and then in favor of ``block``. If no rule matches, a URL is blocked
    when its host is a ``domain`` in ``blocked_domains`` or a subdomain of one.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as
    empty; rules and domains with any other null are ignored. Duplicate rows each get the same
    result. URLs may be of any length, and other columns are ignored. Empty ``pages`` produces an
    empty result, and all URLs are allowed if there are no rules or blocked domains.
    """
    evaluated = _apply_url_rules(pages.select("page_id", "url"), rules, blocked_domains)
    return evaluated.select(
        "page.page_id", "host", "path", "rule", "verdict", "listed_domain"
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame
) -> DataFrame:
    """Return the rows that ``evaluate_urls`` allows, with all their columns."""
    return (
        _apply_url_rules(pages, rules, blocked_domains)
        .filter(F.col("verdict") == ALLOW)
        .select("page.*")
    )


def _apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame
) -> DataFrame:
    url = text_or_empty("url")
    parsed = pages.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    entries = _build_rule_entries(rules, blocked_domains)
    key_shapes = entries.select(
        "kind", F.size(F.split("domain", r"\.")), F.length("path")
    ).distinct()
    lookup_keys = _build_lookup_keys(sorted(map(tuple, key_shapes.collect())))
    cascade = build_bloom_cascade(
        listed=entries.select(_key(F.struct("*"))),
        universe=parsed.select(F.explode(lookup_keys).alias("probe")).select(
            _key(F.col("probe"))
        ),
    )
    return _with_verdicts(parsed, lookup_keys, cascade)


def _build_rule_entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    """Union the rules and blocklisted domains into a common ``kind, domain, path`` schema."""
    verdict = F.col("verdict")
    validated_verdict = F.when(
        verdict.isNull() | verdict.isin(ALLOW, BLOCK), verdict
    ).otherwise(
        F.raise_error(F.concat(F.lit("a rule has the unknown verdict "), verdict))
    )
    rule_entries = rules.select(
        validated_verdict, ascii_lower(F.col("host")), text_or_empty("path")
    )
    blocklist_entries = blocked_domains.select(
        F.lit(_BLOCKLIST_KIND), ascii_lower(F.col("domain")), F.lit("")
    )
    return rule_entries.union(blocklist_entries).toDF("kind", "domain", "path").dropna()


def _key(entry: Column) -> Column:
    return F.concat_ws("/", entry["kind"], entry["domain"], entry["path"]).alias("key")


def _build_lookup_keys(key_shapes: list[tuple[str, int, int]]) -> Column:
    """Build the entry that would match the URL for each (kind, label count, path length)."""

    def build_lookup_key(kind: str, n_labels: int, path_length: int) -> Column:
        domain = F.substring_index("host", ".", -n_labels)
        path = F.substring("path", 1, path_length)
        return F.struct(
            (F.length(domain) + F.length(path)).alias("length"),
            F.length(domain).alias("domain_length"),
            F.lit(kind).alias("kind"),
            domain.alias("domain"),
            path.alias("path"),
        )

    return F.array(
        *(build_lookup_key(*shape) for shape in key_shapes or [(_BLOCKLIST_KIND, 1, 0)])
    )


def _with_verdicts(
    parsed: DataFrame, lookup_keys: Column, cascade: BloomCascade
) -> DataFrame:
    rule_match = F.array_max(
        F.filter("fits", lambda entry: entry["kind"] != _BLOCKLIST_KIND)
    )
    blocklist_match = F.array_max(
        F.filter("fits", lambda entry: entry["kind"] == _BLOCKLIST_KIND)
    )
    blocklist_verdict = F.when(blocklist_match.isNull(), ALLOW).otherwise(BLOCK)
    return (
        parsed.withColumn(
            "fits", F.filter(lookup_keys, lambda entry: cascade.contains(_key(entry)))
        )
        .withColumn("rule", F.concat(rule_match["domain"], rule_match["path"]))
        .withColumn("verdict", F.coalesce(rule_match["kind"], blocklist_verdict))
        .withColumn("listed_domain", blocklist_match["domain"])
    )
