"""Byte-pair encoding (BPE) merges as a fold over a word's bytes, using higher-order functions."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    replace,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from doorstep.llm.frames import let

# Each part of a word is bit-packed into a long: the rank of its merge with the next part, its
# position and its token id. The minimum part is therefore the leftmost lowest-ranked pair.
_FIELD_BITS = 21
_RANK_SHIFT = 2 * _FIELD_BITS
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_NO_MERGE = _FIELD_MASK
MAX_IDS = _FIELD_MASK

# Above this length, merging one pair at a time is slower than sweeping the whole word.
_LONG_WORD_BYTES = 512
_SHARD_STRIDE = 251

_PairRank = Callable[[Column, Column], Column]


def large_literal(items: pa.Array) -> Column:
    """Build an array literal in Spark's internal binary format.

    ``lit`` would create one object per element, each printed in every plan description and
    deserialised by every task. This literal is a single block of bytes instead.
    """
    single_row = pa.table({"items": pa.ListArray.from_arrays([0, len(items)], items)})
    spark = SparkSession.active()
    jdf = spark.createDataFrame(single_row)._jdf
    value = jdf.queryExecution().executedPlan().executeCollect()[0].getArray(0)
    jvm_sql = spark._jvm.org.apache.spark.sql
    literal = jvm_sql.catalyst.expressions.Literal(
        value, jdf.schema().head().dataType()
    )
    return Column(jvm_sql.classic.ExpressionUtils.column(literal))


def with_merger(
    ranks: Mapping[bytes, int], body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Return ``body(encode)``, where ``encode`` maps a non-empty byte array to its token ids.

    The literal rank map is bound once around ``body``, so the plan holds a single copy. Spark map
    lookups are linear scans, so the map is split into many small shards. Within a shard, a pair's
    left token determines its right token and serves as the key.
    """
    shard_mask = (1 << max(ranks.values()).bit_length()) - 1
    shards = [{} for _ in range(shard_mask + 1)]
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            left, right = ranks.get(token[:split_at]), ranks.get(token[split_at:])
            if left is not None and right is not None:
                shards[(left * _SHARD_STRIDE ^ right) & shard_mask][left] = rank
    rank_map = large_literal(pa.array(shards, pa.map_(pa.int64(), pa.int64())))
    byte_ids = large_literal(pa.array([ranks[bytes([byte])] for byte in range(256)]))

    def encode(word: Column, bound_map: Column) -> Column:
        def get_pair_rank(left: Column, right: Column) -> Column:
            shard = (left * _SHARD_STRIDE).bitwiseXOR(right).bitwiseAND(shard_mask)
            return coalesce(bound_map[shard][left], lit(_NO_MERGE))

        ids = transform(word, lambda byte: byte_ids[byte])
        long_word_case = when(
            size(word) > _LONG_WORD_BYTES, _merge_in_sweeps(ids, get_pair_rank)
        )
        return long_word_case.otherwise(_merge_sequentially(ids, get_pair_rank))

    return let(rank_map, lambda bound_map: body(lambda word: encode(word, bound_map)))


def _merge_sequentially(ids: Column, get_pair_rank: _PairRank) -> Column:
    """Merge the lowest-ranked pair at each step, updating only the two adjacent ranks."""

    def get_token_id(part: Column) -> Column:
        return part.bitwiseAND(_FIELD_MASK)

    def with_rank(unranked: Column, left: Column, right: Column) -> Column:
        return shiftleft(get_pair_rank(left, right), _RANK_SHIFT).bitwiseOR(unranked)

    def merge_pair(parts: Column, best: Column, next_index: Column) -> Column:
        merged_id = shiftright(best, _RANK_SHIFT)
        merged_part = best.bitwiseAND(_FIELD_MASK << _FIELD_BITS).bitwiseOR(merged_id)

        def update_part(part: Column, prev_part: Column) -> Column:
            unranked = part.bitwiseAND((1 << _RANK_SHIFT) - 1)
            return (
                when(
                    part == best,
                    with_rank(
                        merged_part, merged_id, get_token_id(get(parts, next_index + 1))
                    ),
                )
                .when(
                    part == prev_part,
                    with_rank(unranked, get_token_id(part), merged_id),
                )
                .otherwise(part)
            )

        remaining = array_remove(parts, parts[next_index])
        return let(
            get(parts, next_index - 2),
            lambda prev_part: transform(
                remaining, lambda part: update_part(part, prev_part)
            ),
        )

    def merge_step(parts: Column, _: Column) -> Column:
        def merge_if_possible(best: Column) -> Column:
            next_index = array_position(parts, best).cast("int")
            merged = let(
                next_index, lambda bound_index: merge_pair(parts, best, bound_index)
            )
            return when(best < _NO_MERGE << _RANK_SHIFT, merged).otherwise(parts)

        return let(array_min(parts), merge_if_possible)

    def merge_all(tokens: Column) -> Column:
        def pack_part(token_id: Column, position: Column) -> Column:
            unranked = shiftleft(position.cast("long"), _FIELD_BITS).bitwiseOR(token_id)
            return with_rank(unranked, token_id, get(tokens, position + 1))

        parts = aggregate(tokens, transform(tokens, pack_part), merge_step)
        return transform(parts, lambda part: get_token_id(part).cast("int"))

    return let(ids, merge_all)


def _merge_in_sweeps(ids: Column, get_pair_rank: _PairRank) -> Column:
    """Merge all occurrences of the lowest-ranked pair at each step, from left to right.

    In a trained vocabulary a merge never creates a lower-ranked pair, so this gives the same tokens
    as sequential merging, in one step per distinct merge. A megabyte of one repeated character
    takes only a few steps.
    """

    def serialize(tokens: Column) -> Column:
        joined = array_join(tokens.cast("array<string>"), "><")
        return concat(lit("<"), joined, lit(">"))

    def make_state(tokens: Column, done: bool) -> Column:
        return struct(tokens.alias("tokens"), lit(done).alias("done"))

    def sweep(tokens: Column, ranks: Column) -> Column:
        min_rank = array_min(ranks)
        pair = F.slice(tokens, array_position(ranks, min_rank).cast("int"), 2)
        merged_text = replace(
            serialize(tokens), serialize(pair), serialize(array(min_rank))
        )
        merged_ids = split(btrim(merged_text, lit("<>")), "><").cast("array<bigint>")
        return when(min_rank < _NO_MERGE, make_state(merged_ids, False)).otherwise(
            make_state(tokens, True)
        )

    def merge_step(state: Column, _: Column) -> Column:
        tokens = state.tokens
        ranks = transform(
            tokens, lambda left, i: get_pair_rank(left, get(tokens, i + 1))
        )
        return when(state.done, state).otherwise(
            let(ranks, lambda bound_ranks: sweep(tokens, bound_ranks))
        )

    def run_batch(state: Column, n_steps: Column) -> Column:
        next_state = aggregate(array_repeat(lit(0), n_steps), state, merge_step)
        return when(state.done, state).otherwise(next_state)

    # A fold cannot exit early and even a no-op step copies the word, so run steps in growing batches.
    batch_sizes = lit([2**power for power in range(3, _FIELD_BITS + 1)])
    return aggregate(batch_sizes, make_state(ids, False), run_batch).tokens.cast(
        "array<int>"
    )
