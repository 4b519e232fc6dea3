"""Join operators for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.schema import create_literal_df

# Target rows per side in one grid cell of a many-to-many join, giving about a million pairs per cell.
ROWS_PER_CELL = 1_000

# Only this many of the most skewed keys are salted, which bounds the size of the grid broadcast.
# Any other key is joined as usual and accounts for less than 1 / MAX_GRID_KEYS of the total work.
MAX_GRID_KEYS = 10_000
MAX_GRID_SIDE = 10_000

# Cells are hash-partitioned. With several tasks per cell, few tasks receive more than one cell.
TASKS_PER_CELL = 4
MAX_GRID_TASKS = 20_000

# Bloom filter size in 64-bit words. The false positive rate is about 1% with a million keys.
SIEVE_WORDS = 1 << 18

_GRID_SCHEMA = dict.fromkeys(["_key", "_row", "_column"], "bigint")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution broadcasts the table if it is small at runtime, and otherwise splits
    skewed partitions of ``rows`` across tasks. Skew handling only applies to a join with its own
    shuffles, not one that shares its partitioning with an adjacent aggregate or window. Adding a
    hash of the keys to the join key prevents that sharing.
    """
    key_hash = _key_hash(rows, table, keys)
    hashed_rows = rows.withColumn("_route", key_hash)
    return hashed_rows.join(
        table.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def split_by_candidate_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``table`` and non-matches.

    A selective join on wide rows then only needs to shuffle the possible matches. The keys are
    broadcast as a Bloom filter of bounded size, so a larger table only adds false positives.
    """
    key_hash = _key_hash(rows, table, keys)
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            shifted_hash.bitwiseAND(63).cast("int"),
        )
        for shifted_hash in (F.shiftright(key_hash, shift) for shift in (40, 48, 56))
    )
    bit_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(is_candidate).drop("_word", "_bits"), probed.filter(
        ~is_candidate
    ).drop("_word", "_bits")


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, which must be positive.

    Rows with a large count are first split into chunks and repartitioned across the cluster.
    All other rows are exploded without a shuffle.
    """
    num_copies = F.col(copies)
    num_chunks = F.when(
        num_copies > ROWS_PER_CELL, F.floor(F.sqrt(num_copies))
    ).otherwise(1)
    chunks = rows.withColumn("_piece", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
    repartitioned = chunks.filter(num_copies > ROWS_PER_CELL).repartition(
        get_shuffle_parallelism(rows.sparkSession), *chunks.columns
    )
    # Chunk p generates copies p, p + num_chunks, p + 2 * num_chunks and so on.
    copy_index = F.explode(F.sequence("_piece", num_copies - 1, num_chunks))
    all_chunks = chunks.filter(num_copies <= ROWS_PER_CELL).union(repartitioned)
    return all_chunks.withColumn("_copy", copy_index).drop(copies, "_piece", "_copy")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell_rows: int = ROWS_PER_CELL,
    both: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to spread hot keys across tasks.

    For each hot key, left rows are hashed to a grid row and replicated across its columns, and
    right rows the other way around, so every pair is joined in exactly one cell. The partition
    count is explicit because Spark would otherwise coalesce the cells based on input size.

    Hot keys are detected by counting rows per key on each side. If both sides come from one table,
    pass ``both`` to count them in a single scan: the keys of all their rows, plus an ``is_left`` flag.
    """
    key_hash = _key_hash(left, right, keys)
    if both is None:
        left_keys = left.select(*keys, F.lit(True).alias("is_left"))
        both = left_keys.union(right.select(*keys, F.lit(False)))

    def get_salt_count(count_col: str) -> Column:
        return F.least(F.ceil(F.col(count_col) / cell_rows), F.lit(MAX_GRID_SIDE))

    hot_keys = (
        both.groupBy(key_hash.alias("_key"))
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        .filter(F.greatest("lefts", "rights") > cell_rows)
        .orderBy(((F.col("lefts") + 1.0) * (F.col("rights") + 1.0)).desc(), "_key")
        .select("_key", get_salt_count("lefts"), get_salt_count("rights"))
        .take(MAX_GRID_KEYS)
    )
    if not hot_keys:
        return left.join(right, list(keys))
    spark = left.sparkSession
    grid_sizes = F.broadcast(create_literal_df(spark, _GRID_SCHEMA, hot_keys))
    num_cells = sum(num_rows * num_columns for _, num_rows, num_columns in hot_keys)
    num_partitions = max(
        get_shuffle_parallelism(spark), min(TASKS_PER_CELL * num_cells, MAX_GRID_TASKS)
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts, num_replicas = (
            F.greatest(name, F.lit(1)) for name in (salt_col, replica_col)
        )
        return (
            df.withColumn("_key", key_hash)
            .join(grid_sizes, "_key", "left")
            .select(
                *df.columns,
                "_key",
                F.pmod(F.xxhash64(*df.columns), num_salts).alias(salt_col),
                F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_col),
            )
            .repartition(num_partitions, *keys, *_GRID_SCHEMA)
        )

    salted_keys = [*keys, *_GRID_SCHEMA]
    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), salted_keys
    )
    return joined.drop(*_GRID_SCHEMA)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count (tuned to the data), but at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, casting mismatched types to a common one since hashes are type-dependent."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if all(
        key in left_types and left_types[key] == right_types.get(key) for key in keys
    ):
        return F.xxhash64(*keys)
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
