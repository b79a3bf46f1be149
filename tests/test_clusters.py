"""Tests for k-means invariants that hold at any local optimum."""

import numpy as np
import pytest

from doorstep.models import clusters
from doorstep.operators.features import PROFILE_Z_SCORE_COLUMNS
from doorstep.plans import models
from tests.support import collect_by_key, frame, collect_rows

FEATURES = ("x", "y")


def _make_points_df(spark, coordinates):
    rows = [(f"p{n:04d}", *point) for n, point in enumerate(coordinates)]
    return frame(spark, rows, "name string, x double, y double")


def _assert_converged(rows: list[dict], key_col: str, features, k: int) -> None:
    members = sorted(
        (row for row in rows if row["cluster"] is not None),
        key=lambda row: row[key_col],
    )
    assert len(members) == sum(
        all(row[name] is not None for name in features) for row in rows
    )
    labels = np.array([row["cluster"] for row in members])
    assert list(dict.fromkeys(labels)) == list(range(k))

    points = np.array([[row[name] for name in features] for row in members])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 0.01).all()
    if "centre_distance" in rows[0]:
        assert [row["centre_distance"] for row in members] == pytest.approx(
            assigned_sq_distances**0.5, abs=1e-9
        )


def test_recovers_synthetic_clusters(spark):
    centroids = np.tile([[0, 0], [9, 0], [0, 9]], (40, 1))
    noise = np.random.default_rng(0).normal(size=(120, 2))
    points_df = _make_points_df(spark, [*(centroids + noise), (None, 1)])
    rows = collect_rows(
        clusters.with_clusters(points_df, "name", FEATURES).orderBy("name")
    )
    assert [row["cluster"] for row in rows] == [0, 1, 2] * 40 + [None]
    _assert_converged(rows, "name", FEATURES, 3)


@pytest.mark.parametrize(
    ("coordinates", "k"),
    [
        ([(1, 1)], 1),
        ([(0, 0), (1, 1)] * 10, 2),
        ([(0, 0)] * 500 + [(1e-3, 0), (1e3, 0)], 3),
    ],
)
def test_cluster_count_is_capped_only_by_distinct_point_count(spark, coordinates, k):
    rows = collect_rows(
        clusters.with_clusters(_make_points_df(spark, coordinates), "name", FEATURES)
    )
    _assert_converged(rows, "name", FEATURES, k)


def test_widely_varying_scales_produce_no_empty_clusters(spark):
    points_df = _make_points_df(
        spark, [(0, 0)] * 200 + [(100.0**n, 0) for n in range(4)]
    )
    sweep = collect_rows(
        clusters.cluster_count_sweep(points_df, "name", FEATURES, counts=[5, 6])
    )
    assert [(row["k"], row["n_members"]) for row in sweep] == [(5, 200)] + [(5, 1)] * 4


def test_clustering_is_independent_of_partitioning_and_row_order(spark):
    coordinates = np.random.default_rng(1).random((300, 2))
    points_df = _make_points_df(spark, coordinates)
    original, repartitioned = (
        collect_by_key(clusters.with_clusters(df, "name", FEATURES), "name", "cluster")
        for df in (points_df, points_df.repartition(7).sortWithinPartitions("y"))
    )
    assert original == repartitioned


def test_sweep_metrics_match_nearest_centroid_assignments(spark, small_dir):
    vans = collect_rows(
        models.van_clusters(spark, small_dir).select(*PROFILE_Z_SCORE_COLUMNS).dropna()
    )
    points = np.array([list(van.values()) for van in vans])
    sweep = collect_rows(models.van_cluster_count_sweep(spark, small_dir))
    assert {row["k"] for row in sweep} == set(range(2, 7))
    for k in range(2, 7):
        rows = [row for row in sweep if row["k"] == k]
        assert [row["cluster"] for row in rows] == list(range(k))
        centroids = np.array(
            [[r["volume_z"], r["duration_z"], r["failure_z"]] for r in rows]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for cluster_id, row in enumerate(rows):
            is_member = sq_distances.argmin(axis=1) == cluster_id
            assert row["n_vans"] == is_member.sum()
            assert row["within_ss"] == pytest.approx(
                sq_distances[is_member, cluster_id].sum()
            )
            assert centroids[cluster_id] == pytest.approx(
                points[is_member].mean(axis=0), abs=0.001
            )
