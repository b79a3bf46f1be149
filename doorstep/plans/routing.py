"""Fleet route optimization queries."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import routing
from doorstep.plans.inputs import raw_records


def van_day_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stops per van and day, and flag the busiest van-day."""
    return routing.with_busiest_flag(routing.count_stops(_load_stops(spark, data_dir)))


def busiest_van_day_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a minimum-cost round trip through the first eight stops of the busiest van-day."""
    return routing.build_busiest_route(_load_stops(spark, data_dir))


def fleet_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a minimum-cost round trip through all stops of each van-day."""
    return routing.build_routes(_load_stops(spark, data_dir))


def fleet_route_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each optimal route into parts of at most 100 stops to support any van-day size."""
    return routing.build_route_parts(_load_stops(spark, data_dir))


def fleet_route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg of the optimal routes, with its destination delivery and running cost."""
    return routing.build_route_legs(_load_stops(spark, data_dir))


def route_arc_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost matrix for each trip of up to eight stops, as input for a solver."""
    return routing.compute_arc_costs(_load_stops(spark, data_dir))


def route_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each van's cost savings from using the optimal stop order over dispatch order."""
    return routing.compute_route_savings(_load_stops(spark, data_dir))


def _load_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.get_routable_stops(raw_records(spark, data_dir))
