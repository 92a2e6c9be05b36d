"""Tests for the chart publishing job, including visa feeds with custom labels."""

import pytest

from statmart.errors import MissingInputError
from statmart.plans.charts import Charts
from statmart.queries import charts_sql, trees_sql
from statmart.sources.feeds import Feeds
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan

VISA_LABELS = [
    "NZ and Australian citizens",
    "Visitor",
    "Work",
    "Student",
    "Resident",
    "Other",
]
VIETNAM_ARRIVALS_BY_VISA = dict(
    zip([*VISA_LABELS, "TOTAL"], [2780, 5206, 8602, 14720, 2858, 3338, 37499])
)


def test_published_charts_match_reference_sql_and_are_overwritten_on_rerun(
    spark, lake, feed, awkward_dir
):
    charts = Charts(lake)
    with pytest.raises(MissingInputError):
        charts.read("map")
    charts.publish(Feeds(spark, awkward_dir))
    reference_queries = {
        "map": charts_sql.MAP_LAYER,
        "tooltips": charts_sql.MAP_TOOLTIPS,
        "scatter": charts_sql.MIGRATION_VS_GDP,
        "radar": charts_sql.VISA_PROFILES_SCALED,
        "treemap": trees_sql.TREEMAP_LEAVES,
        "invalid_trees": f"SELECT * FROM ({trees_sql.TREE_VALIDATION}) WHERE NOT is_valid",
    }
    for dataset, sql in reference_queries.items():
        assert_matches_sql(charts.read(dataset), sql, awkward_dir)
    assert "EqualTo(year,2020)" in get_physical_plan(charts.read("map", year=2020))

    arrivals = feed(
        "annual_arrivals",
        ("Alba", "2020 P", ".."),
        (" ", "2020", "1"),
        ("Brio", "FY20", "7*"),
    )
    visas = feed("visa_feed", (VISA_LABELS[0], "Alba", "4"))
    charts.publish(
        Feeds(spark, awkward_dir, annual_arrivals=arrivals, visa_feed=visas),
        VISA_LABELS,
    )
    assert_rows(charts.read("line"), [(1, "Alba", 2020, None), (3, "Brio", None, 7)])
    assert_rows(
        charts.read("radar", country="Alba", axis_no=1),
        [("Alba", 1, VISA_LABELS[0], 4, 1.0)],
    )
