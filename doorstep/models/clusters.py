"""K-means clustering of zones or vans, with labels that are stable across runs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from doorstep.functions.nulls import all_not_null
from doorstep.models.training import build_training_set
from doorstep.operators.features import PROFILE_Z_SCORE_COLUMNS
from doorstep.operators.lookup import materialize_and_measure
from doorstep.operators.sampling import SEED
from doorstep.session import run_in_parallel
from doorstep.sources.tables import literal_table

DEFAULT_K = 3
K_RANGE = range(2, 7)

_MAX_ITERATIONS = 300
_MAX_STARTS = 10


@dataclass(frozen=True)
class Cluster:
    """A non-empty cluster: its fitted centre and summary statistics of its members."""

    centre: list[float]
    mean: list[float]
    size: int
    within_ss: float


def with_clusters(
    profiles: DataFrame,
    key: str,
    features: Sequence[str] = PROFILE_Z_SCORE_COLUMNS,
    k: int = DEFAULT_K,
    seed: int = SEED,
) -> DataFrame:
    """Add ``cluster`` and ``centre_distance``, the distance to the cluster mean.

    Both are null if any feature is null. There are ``k`` non-empty clusters, or one per distinct
    point if there are fewer than ``k``. They are numbered from 0 in order of their minimum ``key``.
    """
    clusters = _fit_kmeans(
        _prepare_points(profiles, key, features), key, features, k, seed
    )
    cluster_id, distance = lit(None), lit(None)
    if clusters:
        nearest = _nearest_centre(features, [cluster.centre for cluster in clusters])
        cluster_id = when(all_not_null(*features), nearest)
        distance = sqrt(
            _squared_distances(features, [c.mean for c in clusters])[cluster_id]
        )
    return profiles.withColumns(
        {"cluster": cluster_id.cast("int"), "centre_distance": distance.cast("double")}
    )


def cluster_count_sweep(
    profiles: DataFrame,
    key: str,
    features: Sequence[str] = PROFILE_Z_SCORE_COLUMNS,
    counts: Iterable[int] = K_RANGE,
    seed: int = SEED,
) -> DataFrame:
    """Return each cluster's centre, size and within-cluster sum of squares for each ``k``.

    Values of ``k`` in ``counts`` that exceed the number of distinct points are skipped.
    """
    spark, points, counts = (
        profiles.sparkSession,
        _prepare_points(profiles, key, features),
        list(counts),
    )
    fits = run_in_parallel(
        spark, *[partial(_fit_kmeans, points, key, features, k, seed) for k in counts]
    )
    rows = [
        (k, cluster_id, *cluster.centre, cluster.size, cluster.within_ss)
        for k, clusters in zip(counts, fits, strict=True)
        if len(clusters) == k
        for cluster_id, cluster in enumerate(clusters)
    ]
    centre_ddl = ", ".join(f"{name} double" for name in features)
    schema = f"k int, cluster int, {centre_ddl}, n_members bigint, within_ss double"
    return literal_table(spark, rows, schema)


def _prepare_points(
    profiles: DataFrame, key: str, features: Sequence[str]
) -> DataFrame | None:
    complete_rows = materialize_and_measure(
        profiles.filter(all_not_null(*features)).select(key, *features)
    )
    return (
        build_training_set(complete_rows, [key], features)
        if complete_rows.figures.n_rows
        else None
    )


def _fit_kmeans(
    points: DataFrame | None, key: str, features: Sequence[str], k: int, seed: int
) -> list[Cluster]:
    """Fit k-means and return the clusters ordered by their minimum key.

    MLlib can leave a cluster empty, especially when there is an extreme outlier. The fit is then
    retried with a new seed and more initialisation steps, unless no cluster has two distinct points.
    """
    if points is None:
        return []
    point = struct(*features)
    for attempt in range(_MAX_STARTS):
        init_params = {"seed": seed + attempt, "initSteps": 2 + attempt * k}
        # The block solver fails if initialisation yields fewer than k centres.
        model = KMeans(k=k, maxIter=_MAX_ITERATIONS, solver="row", **init_params).fit(
            points
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
        stats_df = points.groupBy(
            _nearest_centre(features, centres).alias("centre")
        ).agg(
            F.min(key).alias("first_key"),
            array(*map(avg, features)).alias("mean"),
            count("*").alias("size"),
            F.sum(array_min(_squared_distances(features, centres))).alias("within_ss"),
            (F.min(point) < F.max(point)).alias("can_split"),
        )
        stats = sorted(stats_df.take(k), key=lambda row: row.first_key)
        if len(stats) == k or not any(row.can_split for row in stats):
            return [
                Cluster(centres[row.centre], row.mean, row.size, row.within_ss)
                for row in stats
            ]
    raise RuntimeError(
        f"K-means found fewer than {k} clusters in {_MAX_STARTS} starts."
    )


def _squared_distances(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    def build_distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow(`{f}` - ({c}D), 2)" for f, c in zip(features, centre, strict=True)
        )

    return array(*[expr(build_distance_sql(centre)) for centre in centres])


def _nearest_centre(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
