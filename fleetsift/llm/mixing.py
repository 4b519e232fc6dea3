"""Mix documents from overlapping sources to meet per-source token targets.

Token counts are aggregated by pattern, the set of sources that a document belongs to. A min-cost
flow determines how many tokens each pattern contributes to each source. A seeded hash assigns each
pattern's documents to buckets (the ``lot`` column), and whole buckets are selected to match the
flow. The plan size is therefore independent of the corpus size, and a source's documents are never
sorted or collected, however large the source is.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetsift.llm.corpus import word_count
from fleetsift.llm.token_flow import SourcePattern, Source, solve_token_flow
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize

MAX_EPOCHS = 2
NUM_BUCKETS = 512

# The flow is solved on the driver with one node per pattern, so the pattern count is capped.
MAX_PATTERNS = 500_000

# The plan has one row per pattern and bucket. It is broadcast up to this size and shuffled above it.
MAX_BROADCAST_LOTS = 500_000

_SOURCE_LIST_TYPE = pa.list_(pa.string())
_FLOW_SCHEMA = pa.schema(
    {
        "pattern": _SOURCE_LIST_TYPE,
        "sources": _SOURCE_LIST_TYPE,
        "amounts": pa.list_(pa.int64()),
    }
)
_PLAN_SCHEMA = pa.schema(
    {"pattern": _SOURCE_LIST_TYPE, "lot": pa.int64(), "credits": _SOURCE_LIST_TYPE}
)


@dataclass(frozen=True)
class TokenInventory:
    """Bucketed documents and their token counts.

    ``dealt`` holds the documents as ``doc, pattern, size, lot``. ``lots`` holds each pattern's
    token counts per bucket, and ``pattern_sizes`` holds each pattern's total.
    """

    dealt: DataFrame
    lots: DataFrame
    pattern_sizes: dict[SourcePattern, int]

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Token count per source, in code point order with null last.

        A document counts toward each of its sources.
        """
        sizes = Counter()
        for pattern, size in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(pattern, size))
        return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}


def build_inventory(
    docs: DataFrame,
    sources: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
    num_buckets: int = NUM_BUCKETS,
) -> TokenInventory:
    """Bucket documents and count their tokens for ``allocate_documents`` and ``mix_documents``.

    ``sources`` is an array of source names and defaults to just the ``source`` column. Null is a
    valid source name, and a null array is treated as empty. ``size`` is the token count and
    defaults to the word count of ``text``; null counts as 0. Within a pattern, rows with the same
    ``doc_id`` and size hash to the same bucket and so get the same allocation.

    Raises ``ValueError`` if there are more than ``MAX_PATTERNS`` distinct sets of sources.
    """
    sources = F.array("source") if sources is None else sources
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    pattern = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    bucketed_docs = docs.select(
        F.struct("*").alias("doc"), pattern.alias("pattern"), size.alias("size")
    )
    bucket_hash = F.xxhash64(F.lit(seed), "doc.doc_id", "size")
    bucketed_docs = bucketed_docs.withColumn(
        "lot", F.pmod(bucket_hash, F.lit(num_buckets))
    )
    bucket_sizes = (
        bucketed_docs.groupBy("pattern", "lot")
        .agg(F.sum("size").alias("size"))
        .groupBy("pattern")
        .agg(
            F.sum("size").alias("size"),
            F.collect_list(F.array("lot", "size")).alias("lots"),
        )
    )
    bucket_sizes = materialize(bucket_sizes, "lots")
    patterns = bucket_sizes.select("pattern", "size").take(MAX_PATTERNS + 1)
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have more than {MAX_PATTERNS} different sets of sources"
        )
    patterns.sort(key=lambda row: [*map(_source_sort_key, row.pattern)])
    return TokenInventory(
        bucketed_docs,
        bucket_sizes,
        {tuple(names): n_tokens for names, n_tokens in patterns},
    )


def allocate_documents(
    inventory: TokenInventory,
    targets: Mapping[Source, float],
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Allocate documents to sources and return ``doc, size, credits`` for every row.

    ``credits`` lists the source that each copy of the document counts toward. No document is
    sampled more than ``max_epochs`` times, and copy counts within a pattern differ by at most one.
    Targets that are infeasible under that limit are met as closely as possible.

    Documents with no tokens or no targeted source get no copies, and long documents are never
    split. Empty input gives an empty result. The allocation is deterministic.
    """
    flows = solve_token_flow(inventory.pattern_sizes, targets, max_epochs)
    rows = [
        {"pattern": pattern, "sources": list(flow), "amounts": list(flow.values())}
        for pattern, flow in flows.items()
    ]
    flows_df = inventory.lots.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _FLOW_SCHEMA)
    )
    plan = inventory.lots.join(flows_df, "pattern").mapInArrow(
        _plan_bucket_allocations, from_arrow_schema(_PLAN_SCHEMA)
    )
    plan = materialize(plan, "mix-plan")
    if plan.count() <= MAX_BROADCAST_LOTS:
        plan = F.broadcast(plan)
    assigned_sources = F.coalesce(
        F.when(F.col("size") > 0, F.col("credits")), F.array()
    )
    allocated_docs = lookup(inventory.dealt, plan, ["pattern", "lot"], "left")
    return allocated_docs.select("doc", "size", assigned_sources.alias("credits"))


def mix_documents(
    inventory: TokenInventory,
    targets: Mapping[Source, float],
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return one row per copy from ``allocate_documents``, adding ``mix_epoch, mix_source``.

    Input columns with those two names are overwritten, and all others pass through.
    """
    copies = allocate_documents(inventory, targets, max_epochs).select(
        "doc", F.posexplode("credits")
    )
    doc = (
        F.col("doc")
        .withField("mix_epoch", F.col("pos"))
        .withField("mix_source", F.col("col"))
    )
    return copies.select(doc.alias("doc")).select("doc.*")


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _plan_bucket_allocations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        allocations = _allocate_buckets(
            dict(sorted(row["lots"])), dict(zip(row["sources"], row["amounts"]))
        )
        rows = [
            {"pattern": row["pattern"], "lot": bucket_id, "credits": names}
            for bucket_id, names in allocations
        ]
        yield pa.RecordBatch.from_pylist(rows, _PLAN_SCHEMA)


def _allocate_buckets(
    bucket_sizes: Mapping[int, int], flow: Mapping[Source, int]
) -> Iterator[tuple[int, list[Source]]]:
    """Yield each bucket id with the sources that its copies are assigned to.

    Every bucket is used once per full epoch, and a subset of buckets covers the remainder.
    """
    sizes = np.array(list(bucket_sizes.values()))
    epochs, remainder = divmod(sum(flow.values()), int(sizes.sum()))
    copies = epochs + _approximate_subset_sum(sizes, remainder)
    deficits = dict(flow)
    bucket_ids = list(bucket_sizes)
    # Assign the largest buckets first so that the small ones can balance the remaining deficits.
    for index in np.argsort(-sizes, kind="stable"):
        assigned_sources = []
        for _ in range(copies[index]):
            assigned_sources.append(max(deficits, key=deficits.get))
            deficits[assigned_sources[-1]] -= sizes[index]
        yield bucket_ids[index], assigned_sources


def _approximate_subset_sum(sizes: np.ndarray, target: int) -> np.ndarray:
    """Return a boolean mask selecting sizes that sum to approximately ``target``.

    Greedily selects the buckets that fit, in order, then runs a local search that adds, drops or
    swaps one bucket at a time until the error stops decreasing.
    """
    selected = np.zeros(len(sizes), bool)
    residual = target
    for index, size in enumerate(sizes):
        if 0 < size <= residual:
            selected[index], residual = True, residual - size
    while True:
        excluded = np.flatnonzero(~selected)
        included = np.flatnonzero(selected)
        residuals = residual - np.subtract.outer(
            np.append(sizes[excluded], 0), np.append(sizes[included], 0)
        )
        add_idx, drop_idx = np.unravel_index(
            np.argmin(np.abs(residuals)), residuals.shape
        )
        if abs(residuals[add_idx, drop_idx]) >= abs(residual):
            return selected
        (
            selected[excluded[add_idx : add_idx + 1]],
            selected[included[drop_idx : drop_idx + 1]],
        ) = (True, False)
        residual = residuals[add_idx, drop_idx]
