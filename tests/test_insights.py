"""Tests for insight metrics and panels on a small series, against manually calculated values."""

import pytest

from statmart.errors import InputError
from statmart.operators import concentration, series, subtotals
from statmart.operators.cleaning import series_points
from statmart.operators.panels import Section, panel
from statmart.plans.dashboard import Dashboard
from tests.compare import assert_rows, collect_rows

ARRIVALS_FROM_2018 = {
    "Alba": [100, 120, 30, 60, 150],
    "Brio": [200, 200, 200, 200, 200],
    "South Africa": [50, 80, 20, 40, 100],
    "TOTAL": [350, 400, 250, 300, 450],
}
AGE_BANDS = {
    "0-19 years": 1_500_000,
    "20-29 years": 2_000_000,
    "30-39 years": 499_000,
    "40-49 years": 1000,
}


@pytest.fixture(scope="module")
def arrivals_of(feed):
    def build(arrivals):
        rows = (
            (name, str(year), str(n))
            for name in arrivals
            for year, n in enumerate(arrivals[name], 2018)
        )
        return feed("annual_arrivals", *rows)

    return build


@pytest.fixture(scope="module")
def dashboard(spark, feed, arrivals_of, tmp_path_factory):
    sample_dashboard = Dashboard(spark, str(tmp_path_factory.mktemp("dashboard")))
    age_band_rows = (
        (9, name, "age", str(population)) for name, population in AGE_BANDS.items()
    )
    sample_dashboard.refresh(
        arrivals_of(ARRIVALS_FROM_2018), feed("tree_nodes", (9, "age"), *age_band_rows)
    )
    return sample_dashboard


@pytest.mark.parametrize(
    ("report", "key", "values"),
    [
        (
            "year",
            2022,
            "450 | 2 | 50.0% | 200 (44.4%) | 150 (33.3%) | 77.8% of year total | Brio leads with 44.4%",
        ),
        (
            "year",
            2018,
            "350 | 2 | N/A% | 200 (57.1%) | 100 (28.6%) | 85.7% of year total | Brio leads with 57.1%",
        ),
        (
            "series",
            "Alba",
            "460 | 92 | 50.0% | 2022 - 150 | 2020 - 30 | 120 | Increasing (400.0%) | -75.0% | 100 | 150",
        ),
        (
            "series",
            "Brio",
            "1.0K | 200 | 0.0% | 2018 - 200 | 2018 - 200 | 0 | Decreasing (0.0%) | 0.0% | 200 | 200",
        ),
        ("position", "Alba", "#3 of 4 countries | 13.14% | 460 | 92 | Medium | 46.3%"),
        (
            "segment",
            9,
            "2.00M (50.0%) | 1.50M (37.5%) | 499.0K (12.5%) | 1.0K (0.0%)"
            " | 4.00M | 62.5% | 62.5% | 20-29 years | 50.0% of total",
        ),
        (
            "summary",
            None,
            "3.5K | 5 | 4 | 700 | 1.8K (50.0%) | 1.0K (28.6%) | 460 (13.1%) | 290 (8.3%)"
            " | 2022 - 900 | 2020 - 500 | 28.6% | 100.0% of total | TOTAL | Positive | High",
        ),
    ],
)
def test_published_panels(dashboard, report, key, values):
    rows = dashboard.read(report, key).orderBy("section_no", "row_no").collect()
    assert " | ".join(row.value for row in rows) == values
    assert all(row.title and row.heading and row.label for row in rows)


def test_refresh_overwrites_reports_unless_input_is_invalid(
    spark, tmp_path, feed, arrivals_of
):
    dashboard = Dashboard(spark, str(tmp_path))
    empty_nodes_df = feed("tree_nodes")
    dashboard.refresh(arrivals_of(ARRIVALS_FROM_2018), empty_nodes_df)
    dashboard.refresh(arrivals_of({"Dune": [1]}), empty_nodes_df)
    with pytest.raises(InputError, match="estimate"):
        dashboard.refresh(
            arrivals_of(ARRIVALS_FROM_2018).drop("estimate"), empty_nodes_df
        )
    expected = [
        ("year", 1, 6),
        ("series", 1, 10),
        ("position", 1, 6),
        ("segment", 0, 0),
        ("summary", 1, 12),
    ]
    assert_rows(dashboard.contents(), expected)


def test_volatility_uses_rounded_mean_and_is_classified_at_display_precision(
    arrivals_of,
):
    arrivals = {
        "pair": [1, 2],
        "edge": [7004, 12996],
        "zero": [-1, 1],
        "huge": [4 * 10**18, 4 * 10**18 + 2],
    }
    volatility_df = series.series_volatility(series_points(arrivals_of(arrivals)))
    assert_rows(
        volatility_df.select("country", "average", "variance", "stability"),
        [
            ("pair", 2, 0.5, "Medium"),
            ("edge", 10000, 2996.0**2, "Medium"),
            ("zero", 0, 1.0, "Low"),
            ("huge", 4 * 10**18 + 1, 1.0, "High"),
        ],
    )


def test_year_over_year_is_null_when_previous_year_is_missing(feed):
    arrivals_df = feed(
        "annual_arrivals",
        ("Total", "2018", "5"),
        ("TOTAL", "2020", "8"),
        ("Alba", "2021", "1"),
    )
    changes_df = concentration.year_over_year(series_points(arrivals_df)).select(
        "year", "change"
    )
    assert_rows(changes_df, [(2018, None), (2020, None), (2021, -100.0)])


def test_ties_resolve_to_earliest_peak_year_and_latest_low_year(arrivals_of):
    overview_df = concentration.dataset_overview(
        series_points(arrivals_of({"Alba": [5, 5]}))
    )
    assert_rows(
        overview_df.select("peak_year", "low_year", "growth_trend"),
        [(2018, 2019, "Negative")],
    )


def test_exact_subtotal_filter_keeps_countries_with_partial_name_matches(
    feed, arrivals_of
):
    arrivals_df = arrivals_of(
        {name: [1] for name in ("South Africa", " AFRICA ", "Norvia", "Alba")}
    )
    lookup_df = feed("country_lookup", ("Alba", None, "norvia"))
    assert {
        row[1] for row in collect_rows(subtotals.exclude_subtotals(arrivals_df))
    } == {"Norvia", "Alba"}
    filtered_df = subtotals.exclude_exact_subtotals(arrivals_df, lookup_df)
    assert {row[1] for row in collect_rows(filtered_df)} == {"South Africa", "Alba"}


def test_rejects_template_with_multiple_amount_placeholders(spark):
    with pytest.raises(ValueError, match="can't stand"):
        panel(
            spark.range(1),
            [],
            "Title",
            [Section("Heading", {"Label": "{id:amount} of {id:amount}"})],
        )
