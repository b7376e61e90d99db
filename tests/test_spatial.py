"""Compare spatial searches with brute force on dense clusters, the poles, the antimeridian and sparse regions."""

import random

import pytest

from ledgervane.operators.linkage import with_cluster
from ledgervane.operators.spatial import SpatialIndex
from ledgervane.plans.suppliers.zips import read_supplier_positions
from ledgervane.plans.weather.stations import approx_nearest_station
from ledgervane.plans.weather.zip_series import find_nearest_reported_highs
from ledgervane.sources.inputs import read_input
from tests.globe import distance_km, generate_nearby_points
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    to_sorted_rows,
    run_reference_sql,
)

POINTS_SCHEMA = "id bigint, lat double, lon double"
ORIGINS_SCHEMA = "zip bigint, lat double, lon double"
EDGE_CASE_POINTS = [
    (90.0, 0.0),
    (-90.0, 180.0),
    (0.0, 180.0),
    (45.0, -45.0),
    (0.0, 0.0),
]


@pytest.fixture(scope="module")
def targets():
    rng = random.Random(1)
    points = [
        *EDGE_CASE_POINTS,
        *[(40.0, -73.0)] * 20,
        *generate_nearby_points(rng, (40, -73), 0.2, 150),
        *generate_nearby_points(rng, (0, 0), 9000, 60),
    ]
    for centre in EDGE_CASE_POINTS[:4]:
        points += generate_nearby_points(rng, centre, 60, 40)
    return dict(enumerate(rng.sample(points, len(points))))


@pytest.fixture(scope="module")
def origins():
    """Return (key, lat, lon) rows. Most keys have two positions, either close together or far apart."""
    rng = random.Random(2)
    points = [
        *EDGE_CASE_POINTS,
        (0.0, -180.0),
        (-40.0, 107.0),
        (40.0, -73.0),
        *generate_nearby_points(rng, (0, 0), 9000, 40),
    ]
    for centre in [*EDGE_CASE_POINTS[:4], (40, -73), (40.45, -73)]:
        points += generate_nearby_points(rng, centre, 40, 10) + generate_nearby_points(
            rng, centre, 0.1, 6
        )
    return [(i * 3 // 5, *point) for i, point in enumerate(points)]


@pytest.fixture(scope="module")
def distances(origins, targets):
    min_distances = {}
    for key, *point in origins:
        for target_id, position in targets.items():
            target_distances = min_distances.setdefault(key, {})
            target_distances[target_id] = min(
                target_distances.get(target_id, float("inf")),
                distance_km(point, position),
            )
    return min_distances


@pytest.fixture(params=["broadcast", "shuffled"])
def index(request, spark, targets, as_if_large):
    targets_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(target_id, *point) for target_id, point in targets.items()],
    )
    return SpatialIndex(
        targets_df,
        "id",
        crowded_above=16,
        broadcast_rows=len(targets) - (request.param == "shuffled"),
    )


@pytest.mark.parametrize("count", [1, 5])
def test_nearest_matches_brute_force(spark, index, origins, distances, count):
    expected = [
        (key, target_id, target_distances[target_id], rank)
        for key, target_distances in distances.items()
        for rank, target_id in enumerate(
            sorted(
                target_distances,
                key=lambda target_id: (
                    round(target_distances[target_id], 8),
                    target_id,
                ),
            )[:count],
            1,
        )
    ]
    assert_same_rows(
        index.nearest(make_df(spark, ORIGINS_SCHEMA, origins), "zip", count), expected
    )


def test_approximate_nearest_is_within_tolerance(spark, index, origins, distances):
    actual = to_sorted_rows(
        index.nearly_nearest(
            make_df(spark, ORIGINS_SCHEMA, origins), "zip", tolerance=0.5
        )
    )
    assert [key for key, *_ in actual] == sorted(distances)
    for key, target_id, distance, _ in actual:
        assert distance == pytest.approx(distances[key][target_id], abs=1e-6)
        assert distance <= 1.5 * min(distances[key].values()) + 1e-6


def test_patches_contain_each_target_within_radius_exactly_once(
    spark, index, origins, distances
):
    patches_df = index.patches_within(
        make_df(spark, ORIGINS_SCHEMA, origins), "zip", 50
    )
    expected = [
        (key, target_id)
        for key, target_distances in distances.items()
        for target_id in target_distances
        if target_distances[target_id] <= 50
    ]
    assert_same_rows(
        patches_df.join(index.patch_members(), "patch").select("zip", "id"), expected
    )
    assert patches_df.count() < len(expected) / 2


def test_index_above_row_threshold_is_not_broadcast(spark, origins, as_if_large):
    index = SpatialIndex(
        make_df(spark, POINTS_SCHEMA, [(1, 0.0, 0.0), (2, 1.0, 1.0)]),
        "id",
        broadcast_rows=1,
    )
    assert "Broadcast" not in get_final_plan(
        index.nearest(make_df(spark, ORIGINS_SCHEMA, origins), "zip")
    )


def test_nearest_returns_all_targets_when_fewer_than_requested(spark):
    index = SpatialIndex(
        make_df(spark, POINTS_SCHEMA, [(1, 60.0, 1.5), (2, 61.0, 0.0)]), "id"
    )
    actual_df = index.nearest(
        make_df(spark, ORIGINS_SCHEMA, [(7, 60.0, 0.0)]), "zip", count=5
    )
    assert to_sorted_rows(actual_df) == [
        (7, 1, pytest.approx(83.394, abs=1e-3), 1),
        (7, 2, pytest.approx(111.195, abs=1e-3), 2),
    ]


def test_approx_nearest_station_is_within_ten_percent_of_exact_distance(
    spark, data_dir
):
    nearest_rows = [
        row
        for row in to_sorted_rows(
            run_reference_sql(data_dir, "rank_stations_by_distance")
        )
        if row[1] == 1
    ]
    for approx_row, exact_row in zip(
        to_sorted_rows(approx_nearest_station(spark, data_dir)),
        nearest_rows,
        strict=True,
    ):
        assert (
            approx_row[0] == exact_row[0]
            and exact_row[3] - 1e-6 <= approx_row[2] <= 1.1 * exact_row[3] + 1e-6
        )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_days_missed_by_shortlist_fall_back_to_full_search(spark, data_dir):
    expected = run_reference_sql(data_dir, "nearest_reporting_station")
    zip_days_df = spark.createDataFrame(expected.select(["zip", "wx_date"]))
    weather_dfs = [
        read_input(spark, data_dir, table)
        for table in ("weather_stations", "weather_daily")
    ]
    actual_df = find_nearest_reported_highs(
        zip_days_df, read_supplier_positions(spark, data_dir), *weather_dfs, shortlist=1
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("sparse_up_to", [1, 16])
def test_single_linkage_clustering_matches_brute_force(spark, sparse_up_to):
    rng, points = random.Random(3), []
    for centre in EDGE_CASE_POINTS[:3]:
        points += generate_nearby_points(rng, centre, 3, 60)
    # Add dense groups separated by gaps just above or just below the 1 km linkage threshold.
    for step in range(12):
        points += generate_nearby_points(
            rng, (20 + step * (0.01005 + step * 0.00002), 30), 0.03, 30
        )
    expected_labels = list(range(len(points)))
    for point_id, point in enumerate(points):
        linked_labels = {
            expected_labels[other_id]
            for other_id in range(point_id + 1)
            if distance_km(point, points[other_id]) <= 1
        }
        expected_labels = [
            min(linked_labels) if label in linked_labels else label
            for label in expected_labels
        ]
    assert 1 < len(set(expected_labels[180:])) < 12

    points_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    min_id_by_cluster = {}
    actual = to_sorted_rows(
        with_cluster(points_df, 1.0, sparse_up_to).select("id", "cluster")
    )
    assert [
        min_id_by_cluster.setdefault(cluster, point_id) for point_id, cluster in actual
    ] == expected_labels
