"""Round-trip routes from the depot for each van and day.

Records have no coordinates, so all stops are modelled on one line, at their ``reach`` from the
depot: the distance rounded to a tenth of a kilometre, times 100. A leg costs the difference in
reach, and the leg out of the depot has a surcharge equal to the first stop's reach.

Every tour must travel to the farthest stop and back, so only the surcharge depends on the order,
and visiting stops from nearest to farthest is always optimal. A sort therefore replaces a solver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    floor,
    lit,
    posexplode,
    rint,
    size,
    struct,
    to_date,
    when,
)

from doorstep.functions.nulls import all_not_null
from doorstep.operators.lookup import lookup_join, materialize_and_measure
from doorstep.operators.ordered import (
    last_non_null,
    hash_prefixed_keys,
    running_max,
    running_min,
    running_total,
    with_row_number,
    with_running_aggregates,
)
from doorstep.scratch import checkpoint, stage_to_parquet
from doorstep.session import get_max_task_rows

VAN_DAY_KEYS = ("van_id", "route_date")
MAX_STOPS_PER_TRIP = 8
DEPOT_NODE = 0
MAX_STOPS_PER_PART = 100


def get_routable_stops(records: DataFrame) -> DataFrame:
    """Filter to the records that can be routed and add ``route_date`` and ``reach``."""
    reach = rint(col("distance_km") * 10).cast("long") * 10
    return records.filter(
        all_not_null("van_id", "dispatch_time", "distance_km")
    ).withColumns({"route_date": to_date("dispatch_time"), "reach": reach})


def leg_cost(start: Column, end: Column) -> Column:
    """Return the cost between two reach values. A null ``start`` or an ``end`` of 0 is the depot."""
    return coalesce(F.abs(end - start), F.abs(end) + end)


def count_stops(stops: DataFrame) -> DataFrame:
    """Count the stops of each van-day."""
    return stops.groupBy(*VAN_DAY_KEYS).agg(count("*").alias("n_stops"))


def with_busiest_flag(counts: DataFrame) -> DataFrame:
    """Add ``is_busiest`` to the output of ``count_stops``, true for exactly one van-day."""
    van_day = struct(*VAN_DAY_KEYS)
    return counts.withColumn(
        "is_busiest", van_day == _get_busiest_van_day(counts).select(van_day).scalar()
    )


def build_busiest_route(
    stops: DataFrame, max_stops: int = MAX_STOPS_PER_TRIP
) -> DataFrame:
    """Build the route through the first ``max_stops`` stops, in file order, of the busiest van-day."""
    busiest = broadcast(checkpoint(_get_busiest_van_day(count_stops(stops))))
    busiest_stops = stops.select(*VAN_DAY_KEYS, "row_seq", "reach").join(
        busiest, list(VAN_DAY_KEYS), "left_semi"
    )
    route = build_routes(checkpoint(busiest_stops.orderBy("row_seq").limit(max_stops)))
    return busiest.join(route.drop("n_stops"), list(VAN_DAY_KEYS))


def build_routes(stops: DataFrame) -> DataFrame:
    """Build an optimal ``route`` for each van-day, as an array of nodes, with its ``total_cost``.

    Stops are numbered from 1 in file order. A van-day too large for one task is numbered and
    sorted in chunks, and only the final node arrays, four bytes per stop, are merged into one row.
    If that is still too large, ``build_route_parts`` returns the same routes in bounded-size rows.
    """
    max_task_rows = get_max_task_rows(stops.sparkSession)
    stops = stops.select(*VAN_DAY_KEYS, "row_seq", "reach")
    large_keys = materialize_and_measure(
        count_stops(stops).filter(col("n_stops") > max_task_rows).select(*VAN_DAY_KEYS)
    )
    if large_keys.figures.n_rows:
        tours = _build_unsplit_tours(
            lookup_join(stops, large_keys, VAN_DAY_KEYS, "left_anti")
        ).unionByName(
            _build_chunked_tours(
                lookup_join(stops, large_keys, VAN_DAY_KEYS, "left_semi"), max_task_rows
            )
        )
    else:
        tours = _build_unsplit_tours(stops)
    depot = array(lit(DEPOT_NODE))
    route = concat(depot, "nodes", depot).alias("route")
    return tours.select(*VAN_DAY_KEYS, "n_stops", route, "total_cost")


def build_route_parts(
    stops: DataFrame, part_stops: int = MAX_STOPS_PER_PART
) -> DataFrame:
    """Build the routes of ``build_routes`` as rows of at most ``part_stops`` consecutive ``nodes``.

    The parts of a van-day are numbered by ``part_no`` from 1 and exclude the depot.
    ``first_reach`` and ``last_reach`` give the start and end of each part. A large van-day is
    never loaded into a single task.
    """
    numbered = with_row_number(
        stops.select(*VAN_DAY_KEYS, "row_seq", "reach"),
        VAN_DAY_KEYS,
        ["row_seq"],
        "node",
    )
    ordered_stops = with_row_number(
        stage_to_parquet(numbered), VAN_DAY_KEYS, ["reach", "node"], "stop_no"
    )
    return (
        ordered_stops.withColumn(
            "part_no", ceil(col("stop_no") / part_stops).cast("int")
        )
        .groupBy(*VAN_DAY_KEYS, "part_no")
        .agg(
            expr(
                "sort_array(collect_list(struct(stop_no, int(node) AS node))).node AS nodes"
            ),
            F.min("reach").alias("first_reach"),
            F.max("reach").alias("last_reach"),
        )
    )


def build_route_legs(stops: DataFrame) -> DataFrame:
    """Build one row per leg of each van-day's optimal route, including the return to the depot."""
    reach = col("reach")
    ordered_stops = with_running_aggregates(
        stops.select(*VAN_DAY_KEYS, "row_seq", "delivery_id", "reach"),
        VAN_DAY_KEYS,
        ["reach", "row_seq"],
        n_before=running_total(lit(1)),
        nearest=running_min(reach),
        previous=running_max(reach),
    )
    outbound_legs = ordered_stops.select(
        *VAN_DAY_KEYS,
        (coalesce("n_before", lit(0)) + 1).cast("int").alias("leg_no"),
        col("row_seq").alias("to_row_seq"),
        "delivery_id",
        leg_cost(col("previous"), reach).alias("leg_cost"),
        _outbound_cost(coalesce("nearest", reach), reach).alias("running_cost"),
    )
    return_legs = stops.groupBy(*VAN_DAY_KEYS).agg(
        (count("*") + 1).cast("int").alias("leg_no"),
        F.abs(F.max(reach)).alias("leg_cost"),
        _min_tour_cost().alias("running_cost"),
    )
    return outbound_legs.unionByName(return_legs, allowMissingColumns=True)


def compute_arc_costs(
    stops: DataFrame, stops_per_trip: int = MAX_STOPS_PER_TRIP
) -> DataFrame:
    """Compute cost matrices for an external solver, splitting each van-day into trips in file order.

    Arcs stay within a trip, so each stop has at most ``stops_per_trip`` arcs in either direction.
    """
    numbered = with_row_number(
        stops.select(*VAN_DAY_KEYS, "row_seq", "reach"), VAN_DAY_KEYS, ["row_seq"], "n"
    )
    trip_keys = [*VAN_DAY_KEYS, "trip_no"]
    reaches = expr(
        "concat(array(0L), sort_array(collect_list(struct(n, reach))).reach)"
    )
    start = when(col("from_node") != DEPOT_NODE, col("start"))
    return (
        numbered.withColumn("trip_no", ceil(col("n") / stops_per_trip).cast("int"))
        .groupBy(*hash_prefixed_keys(trip_keys))
        .agg(reaches.alias("reaches"))
        .select(
            *trip_keys, "reaches", posexplode("reaches").alias("from_node", "start")
        )
        .select(
            *trip_keys,
            "from_node",
            "start",
            posexplode("reaches").alias("to_node", "end"),
        )
        .filter("from_node != to_node")
        .select(
            *trip_keys,
            "from_node",
            "to_node",
            leg_cost(start, col("end")).alias("arc_cost"),
        )
    )


def compute_route_savings(stops: DataFrame) -> DataFrame:
    """Compare each van's total tour cost in dispatch order with its cost in the optimal order."""
    reach = col("reach")
    previous = col("previous")
    order_by = ["dispatch_time", "row_seq"]
    dispatched_legs = with_running_aggregates(
        stops.select(*VAN_DAY_KEYS, *order_by, "reach"),
        VAN_DAY_KEYS,
        order_by,
        previous=last_non_null(reach),
    )
    # The signed reach differences sum to the last stop's reach, which gives the return leg's cost.
    return_cost = F.abs(F.sum(reach - coalesce(previous, lit(0))))
    tours = dispatched_legs.groupBy(*VAN_DAY_KEYS).agg(
        count("*").alias("n_stops"),
        (F.sum(leg_cost(previous, reach)) + return_cost).alias("dispatched_cost"),
        _min_tour_cost().alias("best_cost"),
    )
    totals = [
        F.sum(name).alias(name) for name in ("n_stops", "dispatched_cost", "best_cost")
    ]
    saving_share = expr("try_divide(dispatched_cost - best_cost, dispatched_cost)")
    van_totals = tours.groupBy("van_id").agg(count("*").alias("n_days"), *totals)
    return van_totals.withColumn("saving_share", saving_share)


def _get_busiest_van_day(counts: DataFrame) -> DataFrame:
    return counts.orderBy(desc("n_stops"), *VAN_DAY_KEYS).limit(1)


def _outbound_cost(min_reach: Column, target_reach: Column) -> Column:
    """Return the cost from the depot to ``target_reach`` via every nearer stop."""
    return F.abs(min_reach) + target_reach


def _min_tour_cost() -> Column:
    """Build an aggregate for the round-trip cost of visiting stops from nearest to farthest."""
    return _outbound_cost(F.min("reach"), F.max("reach")) + F.abs(F.max("reach"))


def _build_unsplit_tours(stops: DataFrame) -> DataFrame:
    reaches_sql = "sort_array(collect_list(struct(row_seq, reach))).reach"
    numbered_sql = (
        f"transform({reaches_sql}, (reach, i) -> struct(reach, i + 1 AS node))"
    )
    tours = stops.groupBy(*hash_prefixed_keys(VAN_DAY_KEYS)).agg(
        count("*").alias("n_stops"),
        expr(f"sort_array({numbered_sql}).node").alias("nodes"),
        _min_tour_cost().alias("total_cost"),
    )
    return tours.select(*VAN_DAY_KEYS, "n_stops", "nodes", "total_cost")


def _build_chunked_tours(stops: DataFrame, chunk_size: int) -> DataFrame:
    chunks = (
        with_row_number(stops, VAN_DAY_KEYS, ["row_seq"], "node")
        .groupBy(*VAN_DAY_KEYS, "reach", floor(col("node") / chunk_size).alias("piece"))
        .agg(expr("sort_array(collect_list(int(node)))").alias("nodes"))
    )
    merged_nodes = expr(
        "flatten(sort_array(collect_list(struct(reach, piece, nodes))).nodes)"
    )
    return chunks.groupBy(*VAN_DAY_KEYS).agg(
        F.sum(size("nodes")).alias("n_stops"),
        merged_nodes.alias("nodes"),
        _min_tour_cost().alias("total_cost"),
    )
