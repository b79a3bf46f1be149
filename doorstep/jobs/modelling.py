"""Modelling job: average durations, zone clusters, the ETA model and the busiest van-day route.

Runs on the raw exported records, without cleaning. Each result is written to the output directory
as CSV with a header, named after its key in the returned dictionary.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from doorstep.jobs import ingest
from doorstep.models import eta
from doorstep.models.clusters import with_clusters
from doorstep.operators import routing, statistics
from doorstep.operators.features import build_scaled_profiles
from doorstep.scratch import checkpoint, create_scratch_dir
from doorstep.session import run_in_parallel
from doorstep.sources.csv_tables import write_reports


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    boosting: eta.BoostingParams = eta.DEFAULT_BOOSTING,
) -> dict[str, DataFrame]:
    """Run the modelling job on the exports in ``input_dir`` and return the reports by name.

    ``output_dir`` defaults to scratch storage. ``overview`` holds the other reports' key metrics.
    """
    output_dir = output_dir or create_scratch_dir(spark, "modelling")
    records = ingest.in_file_order(ingest.run(spark, input_dir, f"{output_dir}/ingest"))
    hourly_durations = statistics.mean_duration_by_hour(records)
    descriptive_reports = {
        "duration_by_zone": lambda: statistics.rank_zones_by_duration(records),
        "duration_by_hour": lambda: checkpoint(
            hourly_durations.orderBy("dispatch_hour")
        ),
        "zone_clusters": lambda: with_clusters(
            build_scaled_profiles(records, "zone_id"), "zone_id"
        ),
        "busiest_van_day_route": lambda: _get_busiest_route(records),
    }
    tables, (model, holdout) = run_in_parallel(
        spark,
        lambda: write_reports(spark, descriptive_reports, output_dir),
        lambda: eta.run_holdout_trial(records, boosting),
    )
    model_reports = {
        "eta_metrics": lambda: checkpoint(eta.holdout_errors(holdout)),
        "eta_feature_importances": model.importances,
    }
    tables |= write_reports(spark, model_reports, output_dir)
    overview = {"overview": lambda: _build_overview(records, tables)}
    return tables | write_reports(spark, overview, output_dir)


def _get_busiest_route(records: DataFrame) -> DataFrame:
    """Return the busiest route, with its stop order cast to a string for CSV output."""
    route = routing.build_busiest_route(routing.get_routable_stops(records))
    return route.withColumn("route", col("route").cast("string"))


def _build_overview(records: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Build one row per ``section`` and ``item``, with separate exact and learned value columns."""
    tables = tables | {"rows": records.groupBy().count()}

    def build_section(
        name: str, item: Column, value_col: str, output_col: str
    ) -> DataFrame:
        metric = col(value_col).cast("double").alias(output_col)
        return tables[name].select(
            lit(name).alias("section"), item.alias("item"), metric
        )

    exact_col = "exact_value"
    learned_col = "learned_value"
    hour = col("dispatch_hour").cast("string")
    van_day = concat_ws(" ", "van_id", "route_date")
    sections = [
        build_section("rows", lit("all"), "count", exact_col),
        build_section(
            "duration_by_zone", col("zone_id"), "avg_duration_min", exact_col
        ),
        build_section("duration_by_hour", hour, "avg_duration_min", exact_col),
        build_section("busiest_van_day_route", van_day, "total_cost", exact_col),
        *[
            build_section("eta_metrics", lit(c), c, exact_col)
            for c in ("n_train", "n_test")
        ],
        *[
            build_section("eta_metrics", lit(c), c, learned_col)
            for c in ("mae_min", "baseline_mae_min")
        ],
        build_section(
            "eta_feature_importances", col("feature"), "importance", learned_col
        ),
        build_section("zone_clusters", col("zone_id"), "cluster", learned_col),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)
