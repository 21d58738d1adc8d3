"""Test privacy-preserving releases: k-anonymity, spatial partitioning and noisy counts."""

from collections import Counter
from random import Random
from statistics import fmean

import pytest

from maskline.privacy import anonymity, map_cells, noise
from maskline.privacy.map_cells import partition_map
from maskline.queries import privacy
from maskline.queries.defaults import REPORT_CONFIG
from maskline.sources.store import Store
from maskline.sources.tables import read_table
from tests.builders import make_df, make_persons_df
from tests.comparison import collect_sorted_rows


def test_each_level_suppresses_one_more_field_and_remaining_rows_are_withheld(
    spark, tmp_path
):
    persons = [{}] * 5
    for level in range(1, 4):
        persons += [
            {name: f"{level}-{n}" for name in anonymity.SUPPRESSION_ORDER[:level]}
            for n in range(5)
        ]
    persons += [{"country": f"alone-{n}"} for n in range(4)]
    released_df = anonymity.publish_release(
        make_persons_df(spark, persons), str(tmp_path)
    )

    assert collect_sorted_rows(released_df, "id", "release_level") == [
        (row_id, (row_id - 1) // 5) for row_id in range(1, 21)
    ]
    store = Store(spark, str(tmp_path))
    assert list(store.read_document("levels").values()) == [5, 5, 5, 5, 0, 4]
    assert "id" not in store.read("release").columns
    assert set(Counter(collect_sorted_rows(store.read("release"))).values()) == {5}


def brute_force_cells(
    points: list[tuple], min_points: int, cell_id: str = "r"
) -> list[tuple]:
    points = [
        point
        for point in points
        if None not in point and abs(point[0]) <= 90 and abs(point[1]) <= 180
    ]
    if len(points) < min_points:
        return []
    axis = (len(cell_id) - 1) % 2
    values = sorted(point[axis] for point in points)
    median = next(
        value for count, value in enumerate(values, 1) if 2 * count >= len(values)
    )
    lower, upper = (
        [point for point in points if (point[axis] <= median) == is_lower]
        for is_lower in (True, False)
    )
    if min(len(lower), len(upper)) >= min_points:
        return brute_force_cells(lower, min_points, cell_id + "0") + brute_force_cells(
            upper, min_points, cell_id + "1"
        )
    return [
        (
            cell_id,
            len(points),
            *(bound_fn(values) for values in zip(*points) for bound_fn in (min, max)),
        )
    ]


@pytest.mark.parametrize("task_points", [150, 10_000])
def test_map_cells_are_independent_of_task_size(spark, task_points):
    rng = Random(2)
    points = [
        (float(rng.randrange(-20, 60)), rng.uniform(-180, 180)) for _ in range(800)
    ]
    points += [(0.0, -0.0), (-0.0, 0.0)] * 200 + [
        (90.0, 180.0),
        (91.0, 0.0),
        (None, 1.0),
        (float("nan"), 1.0),
    ]
    cells_df = partition_map(
        make_df(spark, points, "latitude double, longitude double"), 20, task_points
    )
    assert collect_sorted_rows(cells_df) == brute_force_cells(points, 20)


def test_medians_are_exact_at_high_cardinality(spark):
    rng = Random(4)
    points = [
        (rng.uniform(-90, 90), int(rng.gauss(0, 900)) / 100) for _ in range(120_001)
    ]
    cells_df = partition_map(
        make_df(spark, points, "latitude double, longitude double"), 25_000, 40_000
    )
    assert collect_sorted_rows(cells_df) == brute_force_cells(points, 25_000)


def test_dense_points_are_partitioned_exactly_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(map_cells, "_MAX_BROADCAST_CELLS", 0)
    rng = Random(6)
    points = [(rng.random() ** 30, 7 + rng.random() * 1e-9) for _ in range(400)]
    cells_df = partition_map(
        make_df(spark, points, "latitude double, longitude double"), 20, 150
    )
    assert collect_sorted_rows(cells_df) == brute_force_cells(points, 20)


def test_location_cells_match_brute_force(spark, any_data_dir):
    points = collect_sorted_rows(
        read_table(spark, any_data_dir, "typed_records"),
        "address.latitude",
        "address.longitude",
    )
    assert collect_sorted_rows(
        privacy.location_cells(spark, any_data_dir)
    ) == brute_force_cells(points, 50)


def test_noise_covers_every_cell_with_expected_laplace_scale(spark, any_data_dir):
    persons = collect_sorted_rows(
        read_table(spark, any_data_dir, "persons"),
        "country",
        "age_group",
        "email_provider",
    )
    true_counts = Counter(
        row[:2] for row in persons if row[2] == REPORT_CONFIG.provider
    )
    countries, bands = ({row[index] for row in persons} - {None} for index in (0, 1))
    noisy_counts = collect_sorted_rows(
        privacy.noisy_segment_counts(spark, any_data_dir)
    )

    assert [row[:2] for row in noisy_counts] == sorted(
        (country, band) for country in countries for band in bands
    )
    errors = [
        count - true_counts[country, band] for country, band, count in noisy_counts
    ]
    assert all(0 < abs(error) < 30 for error in errors) and len(set(errors)) == len(
        errors
    )
    if len(errors) >= 1_000:
        assert abs(fmean(errors)) < 0.1 and 0.9 < fmean(map(abs, errors)) < 1.1


def test_noise_depends_on_secret_but_not_partitioning(spark, monkeypatch):
    persons_df = make_persons_df(
        spark, [{"country": f"c{n % 3}", "age_group": f"a{n}"} for n in range(7)]
    )
    # Both secrets are dummy test values.
    noisy_counts = collect_sorted_rows(
        noise.noisy_user_counts(persons_df, REPORT_CONFIG, "one")
    )
    monkeypatch.setattr(noise, "_BANDS_PER_BUNDLE", 2)
    assert (
        collect_sorted_rows(
            noise.noisy_user_counts(persons_df.repartition(3), REPORT_CONFIG, "one")
        )
        == noisy_counts
    )
    assert not set(
        collect_sorted_rows(noise.noisy_user_counts(persons_df, REPORT_CONFIG, "two"))
    ) & set(noisy_counts)
