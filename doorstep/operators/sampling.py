"""Exact-size random samples that do not depend on a table's storage layout or partitioning.

Each row gets a seeded hash of its unique key (the ``ticket`` column), and a sample is the rows
with the smallest hashes. Only the cutoff hash has to be found; membership is then a simple
comparison, so the table itself is never sorted or shuffled.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    lit,
    shiftright,
    struct,
    to_date,
    unix_date,
    xxhash64,
)

from doorstep.operators.top import top_n_per_group
from doorstep.scratch import checkpoint

SEED = 42
TEST_FRACTION = 0.2
TEST_DAYS = 28

# Each counting pass determines twelve more bits of the cutoff hash.
_HASH_PREFIX_SHIFTS = (52, 40, 28, 16, 4)
# Each task sends up to this many candidates to the final top-k.
_MAX_CANDIDATES = 100


def build_sample_predicate(
    df: DataFrame, size: int, seed: int = SEED, key: str = "row_seq"
) -> Column:
    """Build a predicate that matches exactly ``size`` rows of ``df``, or all if there are fewer."""
    row_hash = _sampling_hash(key, seed)
    cutoff = _find_nth_smallest_hash(
        df.select(row_hash.alias("ticket"), col(key).alias("key")), size
    )
    if cutoff is None:
        return lit(False)
    return (row_hash < cutoff.ticket) | (
        (row_hash == cutoff.ticket) & (col(key) <= cutoff.key)
    )


def find_sample_candidates(
    df: DataFrame,
    n_rows: int,
    sample_specs: Sequence[tuple[int, int]],
    key: str = "row_seq",
) -> DataFrame:
    """Find, in one pass, a small set of keys that covers every ``(size, seed)`` in ``sample_specs``.

    ``build_sample_predicate`` returns the same predicate for these keys as for all ``n_rows``.
    Each sample is oversampled by a wide margin; if that still leaves too few candidates, all keys
    are returned.
    """
    fractions = [
        min(Fraction(2 * size + _MAX_CANDIDATES, n_rows or 1), 1)
        for size, _ in sample_specs
    ]
    predicates = [
        _sampling_hash(key, seed) <= int(fraction * (2**64 - 1)) - 2**63
        for (_, seed), fraction in zip(sample_specs, fractions, strict=True)
    ]
    candidates = checkpoint(
        df.select(key).filter(reduce(or_, predicates)).hint("rebalance")
    )
    counts = candidates.agg(array(*map(count_if, predicates))).first()[0]
    has_enough = all(
        n >= min(size, n_rows)
        for n, (size, _) in zip(counts, sample_specs, strict=True)
    )
    return candidates if has_enough else df.select(key)


def exact_sample(
    df: DataFrame, size: int, seed: int = SEED, key: str = "row_seq"
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement."""
    return df.filter(build_sample_predicate(df, size, seed, key))


def sample_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    size: int,
    seed: int = SEED,
    key: str = "row_seq",
) -> DataFrame:
    """Sample ``size`` rows from each group uniformly without replacement."""
    return top_n_per_group(df, group_keys, [_sampling_hash(key, seed), key], size).drop(
        "sort_position"
    )


def with_random_holdout(
    df: DataFrame,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "row_seq",
) -> DataFrame:
    """Add ``is_test``, true for exactly ``fraction`` of the rows, rounded up."""
    size = math.ceil(Fraction(str(fraction)) * df.count())
    return df.withColumn("is_test", build_sample_predicate(df, size, seed, key))


def with_recent_holdout(records: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Add ``is_test``, true for the ``days`` calendar days ending on the latest dispatch date."""
    day = unix_date(to_date("dispatch_time"))
    last_day = records.agg(F.max(day)).first()[0] or 0
    return records.withColumn("is_test", day > last_day - days)


def _sampling_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


def _find_nth_smallest_hash(hashes: DataFrame, rank: int) -> Row | None:
    """Return the hash and key at the one-based ``rank``, or the largest if there are fewer rows.

    Uses radix selection: hashes are counted by their leading bits to find the bucket containing
    the rank, until the rank within the bucket is low enough for a small top-k. Only the first
    count and the checkpoint of its bucket scan the whole table.
    """
    for shift in _HASH_PREFIX_SHIFTS:
        if rank <= _MAX_CANDIDATES:
            break
        prefix = shiftright("ticket", shift)
        n_preceding = F.sum("count").over(Window.orderBy("prefix")) - col("count")
        buckets = (
            hashes.groupBy(prefix.alias("prefix"))
            .count()
            .withColumn("lower", n_preceding)
        )
        target_bucket = (
            buckets.filter(col("lower") < rank).orderBy(desc("prefix")).first()
        )
        if target_bucket is None:
            return None
        hashes = checkpoint(hashes.filter(prefix == target_bucket["prefix"]))
        rank = min(rank - target_bucket["lower"], target_bucket["count"])
    smallest_hashes = hashes.orderBy("ticket", "key").limit(rank)
    return smallest_hashes.agg(F.max(struct("ticket", "key"))).first()[0]
