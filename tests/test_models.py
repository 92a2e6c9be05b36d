"""Tests comparing model fits, clustering and sketches with brute-force, single-machine results."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from statmart.domain import VISA_AXES, YearRange
from statmart.operators import sketches
from statmart.operators.cleaning import series_points
from statmart.operators.clusters import cluster_visa_profiles
from statmart.operators.forecasts import fill_missing_years
from statmart.queries import insights, marts
from statmart.queries.inputs_sql import FACTS, IS_SOURCE, POINTS
from tests.compare import assert_rows, collect_rows, run_sql


def test_country_and_year_effects_match_dense_least_squares_fit(spark, data_dir):
    first_estimates_sql = f"""WITH {POINTS} SELECT country, year, arg_min(estimate, line_no) FROM points
                 WHERE year BETWEEN 2013 AND 2023 AND estimate >= 0 GROUP BY ALL"""
    observed = {
        (country, year): value
        for country, year, value in collect_rows(run_sql(first_estimates_sql, data_dir))
    }
    countries, years = (sorted(set(keys)) for keys in zip(*observed))
    design_matrix = np.array(
        [[float(effect in key) for effect in countries + years] for key in observed]
    )
    coefficients = np.linalg.lstsq(design_matrix, np.log1p(list(observed.values())))[0]
    effects = dict(zip(countries + years, coefficients))

    expected = [
        (
            country,
            year,
            observed.get((country, year)),
            math.exp(effects[country] + effects[year]),
        )
        for country in countries
        for year in years
    ]
    assert_rows(insights.fill_missing_years(spark, data_dir), expected)


def test_held_out_years_are_imputed_and_disconnected_years_stay_null(feed):
    # Each country shares one year with the next, and Zed shares none.
    scales = {"A": 10, "B": 200, "C": 3}
    year_effects = {2013: 1, 2014: 2, 2015: 5, 2016: 4}
    observed_keys = [
        ("A", 2013),
        ("A", 2014),
        ("B", 2014),
        ("B", 2015),
        ("C", 2015),
        ("C", 2016),
    ]
    rows = [
        (name, str(year), str(scales[name] * year_effects[year] - 1))
        for name, year in observed_keys
    ]
    imputed_df = fill_missing_years(
        series_points(feed("annual_arrivals", *rows, ("Zed", "2020", "6")))
    )

    expected = [
        (name, year, float(scales[name] * year_effects[year]))
        for name in scales
        for year in year_effects
    ]
    expected += [(name, 2020, None) for name in scales] + [
        ("Zed", year, None) for year in year_effects
    ]
    assert_rows(imputed_df.drop("observed"), [*expected, ("Zed", 2020, 7.0)])


def assert_is_kmeans_solution(clustered_df, values_by_country):
    values = {
        country: np.maximum(row, 0)
        for country, row in values_by_country.items()
        if max(row) > 0
    }
    countries, totals, clusters, distances = map(
        np.array, zip(*collect_rows(clustered_df))
    )
    assert sorted(zip(countries, totals)) == sorted(
        (name, row.sum()) for name, row in values.items()
    )
    profiles = np.array(
        [values[country] / values[country].sum() for country in countries]
    )

    def compute_centroid_distances(labels):
        centroids = np.array(
            [
                profiles[labels == label].mean(axis=0)
                for label in range(labels.max() + 1)
            ]
        )
        dist_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return dist_matrix[np.arange(len(labels)), labels], dist_matrix.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(clusters)
    baseline_dist, _ = compute_centroid_distances(
        np.unique(profiles.argmax(axis=1), return_inverse=True)[1]
    )
    assert clusters.max() < len(VISA_AXES)
    assert distances == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist > nearest_dist + 1e-9) <= 0.01
    assert np.sum(assigned_dist**2) <= np.sum(baseline_dist**2) + 1e-9


def test_kmeans_converges_from_poor_initialization(feed):
    rng = random.Random(3)
    values = {
        f"place {n}": [rng.randint(40, 60), rng.randint(40, 60), n % 40, 0, 0, 0]
        for n in range(300)
    }
    rows = (
        (axis, name, str(value))
        for name in values
        for axis, value in zip(VISA_AXES, values[name])
    )
    assert_is_kmeans_solution(cluster_visa_profiles(feed("visa_feed", *rows)), values)


def test_approx_source_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = f"""WITH {FACTS} SELECT coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT country_name)
                FROM facts GROUP BY ROLLUP (year)"""
    expected = [
        (period, row_count, pytest.approx(country_count, rel=0.02))
        for period, row_count, country_count in sorted(
            collect_rows(run_sql(exact_counts_sql, data_dir))
        )
    ]
    assert sorted(collect_rows(marts.approx_source_counts(spark, data_dir))) == expected


def test_yearly_sketches_merge_across_year_range(spark):
    # Each year has 100,000 countries, half of which it shares with the next.
    cleaned_df = spark.range(400_000).selectExpr(
        "2013 + int(id DIV 100000) AS year",
        "string(id - id DIV 100000 * 50000) AS country_name",
    )
    counts_df = sketches.countries_in_span(
        sketches.country_sketches(cleaned_df), YearRange(2014, 2015)
    )
    assert collect_rows(counts_df) == [
        ("2014-2015", 200_000, pytest.approx(150_000, rel=0.02))
    ]


def assert_breaks_are_quantiles(breaks_df, points):
    estimates = defaultdict(list)
    for year, estimate in points:
        estimates[year].append(estimate)
    rows = sorted(collect_rows(breaks_df))
    assert [row[:2] for row in rows] == [
        (year, break_no) for year in sorted(estimates) for break_no in range(1, 9)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for year, break_no, count, value in rows:
        assert count == len(estimates[year]) and value in estimates[year]
        assert (
            sum(estimate < value for estimate in estimates[year])
            <= (break_no / 9 + 0.002) * count + 1
        )
        assert (
            sum(estimate <= value for estimate in estimates[year])
            >= (break_no / 9 - 0.002) * count - 1
        )


def test_map_breaks_match_feed_quantiles(spark, data_dir):
    source_points = run_sql(
        f"WITH {POINTS} SELECT year, estimate FROM points WHERE {IS_SOURCE}", data_dir
    )
    assert_breaks_are_quantiles(
        insights.approx_map_breaks(spark, data_dir), collect_rows(source_points)
    )


def test_map_breaks_match_quantiles_when_input_exceeds_sketch_capacity(spark):
    points_df = spark.range(200_000, numPartitions=7).selectExpr(
        "2020 AS year", "pmod(hash(id), 1000) * id AS estimate", "'Brio' AS country"
    )
    assert_breaks_are_quantiles(
        sketches.map_breaks(points_df), collect_rows(points_df.drop("country"))
    )
