"""Round-trip tours for each van and day through stops that have coordinates.

A van-day of normal size is solved as a single chunk that starts and ends at the depot. A larger
one is sorted along a Hilbert curve and split into chunks, each optimized with its first and last
stop fixed. No task therefore has to solve a large van-day as a whole, however many stops it has.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.functions import tours
from doorstep.functions.nulls import all_not_null
from doorstep.operators.lookup import lookup_join, materialize_and_measure
from doorstep.operators.ordered import with_row_number
from doorstep.operators.routing import VAN_DAY_KEYS, count_stops
from doorstep.schema import STOPS_SCHEMA
from doorstep.scratch import stage_to_parquet

MAX_STOPS_PER_CHUNK = 1000
# The search is vectorized across chunks of equal size, so a task should hold many of each size.
_STOPS_PER_TASK = 200_000
_MAX_COSTS_PER_BATCH = 8_100_000
_MAX_CHUNKS_PER_BATCH = 1000


def plan_tours(stops: DataFrame, piece_stops: int = MAX_STOPS_PER_CHUNK) -> DataFrame:
    """Return each stop with its one-based ``stop_no`` and its tour's ``total_cost``.

    ``stops`` has the columns of ``STOPS_SCHEMA``, with coordinates in metres from the depot. Rows
    with a null in any of them are dropped. A leg costs its Euclidean distance in whole tens of
    metres. Tours of up to eight stops are optimal, and those of up to ``piece_stops`` never cost
    more than the nearest-neighbour tour.
    """
    stops = stops.select(*STOPS_SCHEMA.names).filter(all_not_null(*STOPS_SCHEMA.names))
    counts = materialize_and_measure(
        count_stops(stops), total=F.sum("n_stops"), most=F.max("n_stops")
    )
    chunks = stops.withColumns(
        {"piece": lit(0), "is_whole": lit(True), "place": col("row_seq")}
    )
    if has_large_keys := (counts.figures.most or 0) > piece_stops:
        large_keys = materialize_and_measure(
            counts.table.filter(col("n_stops") > piece_stops).select(*VAN_DAY_KEYS)
        )
        split_chunks = _split_into_chunks(
            lookup_join(stops, large_keys, VAN_DAY_KEYS, "left_semi"), piece_stops
        )
        chunks = lookup_join(chunks, large_keys, VAN_DAY_KEYS, "left_anti").unionByName(
            split_chunks
        )

    parallelism = stops.sparkSession.sparkContext.defaultParallelism
    solved = _solve_chunks(
        chunks,
        max(math.ceil((counts.figures.total or 0) / _STOPS_PER_TASK), parallelism),
    )
    if has_large_keys:
        solved = stage_to_parquet(solved)
        with_costs = lookup_join(
            solved, _compute_tour_costs(solved.filter(~col("is_whole"))), VAN_DAY_KEYS
        )
        solved = with_costs.withColumn("cost", coalesce("joined_cost", "cost"))
    stop_no = (col("piece") * piece_stops + col("place") + 1).cast("int")
    return solved.select(
        *STOPS_SCHEMA.names, stop_no.alias("stop_no"), col("cost").alias("total_cost")
    )


def _split_into_chunks(stops: DataFrame, piece_stops: int) -> DataFrame:
    @arrow_udf("long")
    def hilbert_index_udf(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(tours.hilbert_index(x.to_numpy(), y.to_numpy()))

    indexed = stage_to_parquet(
        stops.withColumn("curve", hilbert_index_udf("x_m", "y_m"))
    )
    numbered = with_row_number(
        indexed, VAN_DAY_KEYS, ["curve", "row_seq"], "place"
    ).drop("curve")
    chunk_id = floor((col("place") - 1) / piece_stops)
    return numbered.withColumns({"piece": chunk_id, "is_whole": lit(False)})


def _solve_chunks(chunks: DataFrame, n_tasks: int) -> DataFrame:
    """Set ``place`` to each stop's zero-based position in its chunk, and add the chunk's ``cost``."""

    def solve_partition(table: pa.Table) -> pa.Table:
        keys = [*VAN_DAY_KEYS, "piece"]
        table = table.sort_by([(name, "ascending") for name in (*keys, "place")])
        key_codes = np.stack(
            [table[k].combine_chunks().dictionary_encode().indices for k in keys]
        )
        starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
        sizes = np.diff(starts, append=len(table))
        is_whole = table["is_whole"].to_numpy()[starts]
        # Append the depot as an extra row after the last stop, so that index -1 refers to it.
        x, y = (np.append(table[name].to_numpy(), 0) for name in ("x_m", "y_m"))
        positions, chunk_costs = np.zeros((2, len(x)), np.int64)
        for size, depot_pad in set(
            zip(sizes.tolist(), is_whole.astype(int).tolist(), strict=True)
        ):
            row_idx = starts[
                (sizes == size) & (is_whole == depot_pad), None
            ] + np.arange(size)
            row_idx = np.pad(
                row_idx, ((0, 0), (depot_pad, depot_pad)), constant_values=-1
            )
            batch_size = min(
                max(_MAX_COSTS_PER_BATCH // row_idx.shape[1] ** 2, 1),
                _MAX_CHUNKS_PER_BATCH,
            )
            for nodes in np.split(row_idx, range(batch_size, len(row_idx), batch_size)):
                costs = tours.build_cost_matrices(x[nodes], y[nodes])
                paths = tours.solve_paths(costs)
                chunk_idx = np.arange(len(nodes))[:, None]
                positions[nodes[chunk_idx, paths]] = (
                    np.arange(paths.shape[1]) - depot_pad
                )
                chunk_costs[nodes] = costs[chunk_idx, paths[:, :-1], paths[:, 1:]].sum(
                    axis=1, keepdims=True
                )
        solved = table.drop_columns("place").append_column("place", [positions[:-1]])
        return solved.append_column("cost", [chunk_costs[:-1]])

    task_id = pmod(xxhash64(*VAN_DAY_KEYS, "piece"), lit(n_tasks)).cast("int")
    # Partition by id, because hashing again would give some partitions several ids and others none.
    partitioned = chunks.withColumn("task", task_id).repartitionById(n_tasks, "task")
    schema = partitioned.withColumn("cost", col("place")).schema.toNullable()
    return partitioned.groupBy("task").applyInArrow(solve_partition, schema)


def _compute_tour_costs(solved: DataFrame) -> DataFrame:
    """Sum the cost of each van-day's chunks, the legs between them and the two depot legs."""

    def euclidean_cost(start: Column, end: Column) -> Column:
        dx, dy = (
            zeroifnull(end[axis]) * 1.0 - zeroifnull(start[axis])
            for axis in ("x_m", "y_m")
        )
        return floor(sqrt(dx * dx + dy * dy) / tours.COST_UNIT_M)

    point = struct("x_m", "y_m")
    chunk_keys = [*VAN_DAY_KEYS, "piece"]
    endpoints = solved.groupBy(*chunk_keys, "cost").agg(
        min_by(point, "place").alias("entry"), max_by(point, "place").alias("exit")
    )
    next_entries = endpoints.select(
        *VAN_DAY_KEYS, expr("piece - 1 AS piece"), col("entry").alias("next")
    )
    depot = struct(lit(0).alias("x_m"), lit(0).alias("y_m"))
    outbound_cost = when(
        col("piece") == 0, euclidean_cost(depot, col("entry"))
    ).otherwise(0)
    total = F.sum(
        outbound_cost + col("cost") + euclidean_cost(col("exit"), col("next"))
    )
    return (
        endpoints.join(next_entries, chunk_keys, "left")
        .groupBy(*VAN_DAY_KEYS)
        .agg(total.alias("joined_cost"))
    )
