"""Entity resolution for hosts: match records of the same machine that the feeds name differently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.arrays import flatten_non_null
from fleetsift.functions.hosts import short_hostname
from fleetsift.normalize.scanner import UNKNOWN_HOST
from fleetsift.operators.components import connected_components
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize

MIN_FUZZY_MATCH_LENGTH = 6

_ANY_POSITION = 0


def find_near_miss_hostnames(endpoints: DataFrame, assets: DataFrame) -> DataFrame:
    """Return all pairs of agent-only and scanner-only host keys with an edit distance of 1.

    Joins on single-character deletions to avoid a cross join. Two keys of equal length differ by
    one substitution if and only if deleting the same position makes them equal, and a key is one
    insertion away from a longer key if and only if it is one of that key's deletion variants. The
    equi-join therefore produces no false positives.
    """
    agent_hosts = endpoints.select(short_hostname(F.col("endpoint_name")), F.lit(True))
    named_assets = assets.filter(F.col("hostname") != UNKNOWN_HOST)
    key_sources = (
        agent_hosts.union(
            named_assets.select(short_hostname(F.col("hostname")), F.lit(False))
        )
        .toDF("key", "is_agent")
        .filter(F.length("key") >= MIN_FUZZY_MATCH_LENGTH)
        .groupBy("key")
        .agg(
            F.every("is_agent").alias("agent"),
            F.every(~F.col("is_agent")).alias("scanner"),
        )
    )
    agent_patterns, scanner_patterns = (
        _generate_edit_patterns(
            key_sources.filter(feed), edit_if_longer
        ).withColumnRenamed("key", f"{feed}_key")
        for feed, edit_if_longer in (("agent", "delete"), ("scanner", "insert"))
    )
    pairs = agent_patterns.join(scanner_patterns, ["rest", "place", "edit"])
    return pairs.select("agent_key", "scanner_key", "edit")


def _generate_edit_patterns(keys: DataFrame, edit_if_longer: str) -> DataFrame:
    """Generate each key's join patterns. ``edit_if_longer`` labels pairs where this key is longer."""
    key, position = F.col("key"), F.col("place")
    edit_if_shorter = "insert" if edit_if_longer == "delete" else "delete"
    deletion_variant = F.concat(F.left(key, position - 1), F.substr(key, position + 1))
    # Deleting any character in a run of repeats gives the same variant, so emit only the last one.
    is_run_end = F.substr(key, position, F.lit(1)) != F.substr(
        key, position + 1, F.lit(1)
    )
    patterns = F.stack(
        F.lit(3),
        *(deletion_variant, position, F.lit("replace")),
        *(
            F.when(is_run_end, deletion_variant),
            F.lit(_ANY_POSITION),
            F.lit(edit_if_longer),
        ),
        *(F.when(position == 1, key), F.lit(_ANY_POSITION), F.lit(edit_if_shorter)),
    )
    key_positions = keys.select(
        "key", F.explode(F.sequence(F.lit(1), F.length(key))).alias("place")
    )
    return key_positions.select("key", patterns.alias("rest", "place", "edit"))


def build_identity_clusters(endpoints: DataFrame, scanner_poll: DataFrame) -> DataFrame:
    """Cluster host records into machines using connected components over shared names and IPs.

    Records that share a match key are linked to the smallest node id among them rather than
    pairwise, which gives the same components with a linear number of edges.
    """
    match_keys = materialize(_extract_match_keys(endpoints, scanner_poll), "host-marks")
    valid_keys = match_keys.filter(F.isnotnull("mark"))
    min_nodes = valid_keys.groupBy("mark").agg(F.min("node").alias("neighbour"))
    components = connected_components(
        lookup(valid_keys, min_nodes, ["mark"]).select("node", "neighbour")
    )
    nodes = materialize(
        match_keys.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("node_id"),
            F.coalesce("component", "node").alias("component"),
        ),
        "host-components",
    )
    is_agent = F.col("node_id").startswith("agent:")
    clusters = nodes.groupBy("component").agg(
        F.min("node_id").alias("cluster_id"),
        F.count_if(is_agent).alias("agent_nodes"),
        F.count_if(~is_agent).alias("scanner_nodes"),
    )
    return lookup(nodes, clusters, ["component"]).drop("component")


def _extract_match_keys(endpoints: DataFrame, scanner_poll: DataFrame) -> DataFrame:
    """Extract each record's name and IP match keys; ``mark`` is null for non-identifying values."""
    agent_keys = endpoints.select(
        F.concat(F.lit("agent:"), "endpoint_id"),
        _name_match_key(F.col("endpoint_name")),
    )
    key_arrays = F.array(
        F.transform(flatten_non_null(F.array("hostname", "fqdn")), _name_match_key),
        F.transform("ipv4", _address_match_key),
    )
    scanner_keys = scanner_poll.filter(F.isnotnull("asset_uuid")).select(
        F.concat(F.lit("scanner:"), "asset_uuid"),
        F.explode_outer(flatten_non_null(key_arrays)),
    )
    return agent_keys.union(scanner_keys).toDF("node", "mark")


def _name_match_key(name: Column) -> Column:
    short_name = F.substring_index(F.lower(F.trim(name)), ".", 1)
    return F.when(
        ~short_name.rlike(r"\A(\d*|localhost)\z"), F.concat(F.lit("name:"), short_name)
    )


def _address_match_key(address: Column) -> Column:
    is_identifying = (address != "") & ~address.startswith("127.")
    return F.when(is_identifying, F.concat(F.lit("address:"), address))
