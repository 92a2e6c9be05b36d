"""Visa, monthly, job-health and chart-axis aggregates, checked against hand-computed results on synthetic rows."""

from datetime import UTC, date, datetime, timedelta

from statmart.operators import seeds
from statmart.operators.breakdowns import net_migration_by_age
from statmart.queries import insights, marts
from tests.awkward_feeds import write_feeds
from tests.compare import assert_rows, collect_rows


def add_line_numbers(*rows):
    return [(line_no, *row) for line_no, row in enumerate(rows, 1)]


def test_arrivals_by_visa(spark, tmp_path):
    feed = add_line_numbers(
        ("Alba", "2020", "30", "Work"),
        ("TOTAL", "2020-07", "10", " work "),
        ("Alba", "2020", "25", "Citizens"),
        ("Alba", "2020", "20", "TOTAL"),
        ("Brio", "2020", "15", "Transit"),
        ("Brio", "2020", "n/a", None),
        ("", "2020", "99", "Work"),
        ("Alba", "2021", "0", "Student"),
    )
    expected = [
        (2020, "WORK", "Work Visa", "Temporary", 2, 40, 40.0),
        (2020, "CITIZENS", "Citizens", "No visa", 1, 25, 25.0),
        (2020, "TOTAL", "Published total", "Subtotal", 1, 20, 20.0),
        (2020, "UNCLASSIFIED", "Unclassified", "Unknown", 2, 15, 15.0),
        (2021, "STUDENT", "Student Visa", "Temporary", 1, 0, None),
    ]
    assert_rows(
        marts.migration_by_visa(spark, write_feeds(tmp_path, {"migration_feed": feed})),
        expected,
    )


def test_arrivals_by_visa_sum_to_yearly_totals(spark, data_dir):
    yearly_df = marts.migration_by_visa(spark, data_dir).groupBy("year").sum("arrivals")
    assert_rows(
        yearly_df,
        collect_rows(
            marts.yearly_totals(spark, data_dir).select("year", "total_arrivals")
        ),
    )


def test_monthly_running_total_resets_each_fiscal_year(spark, tmp_path):
    periods = {
        "2020-05": "1",
        "2020-06": "2",
        "2020-06 P": "4",
        "2020-07": "8",
        "2020": "9",
        "2020-13": "9",
    }
    feed = add_line_numbers(*(("Alba", *period) for period in periods.items()))
    monthly_df = marts.migration_by_month(
        spark, write_feeds(tmp_path, {"migration_feed": feed})
    )
    expected = [(88, 4, 2020, 0, 0, 0), (89, 5, 2020, 1, 1, 1), (90, 6, 2020, 2, 6, 7)]
    expected += [(91, 7, 2021, 1, 8, 8), (92, 8, 2021, 0, 0, 8)]
    assert_rows(
        monthly_df.filter("year = 2020 AND month BETWEEN 4 AND 8").drop("year"),
        expected,
    )
    assert_rows(monthly_df.selectExpr("count(*)", "sum(arrivals)"), [(168, 15)])


def test_job_health_by_month(spark, tmp_path):
    def make_run(status, inserted, failed, started_at, duration_seconds):
        completed_at = started_at and started_at + timedelta(seconds=duration_seconds)
        return (
            "etl",
            None,
            None,
            None,
            inserted,
            None,
            failed,
            status,
            None,
            started_at,
            completed_at,
        )

    march = datetime(2024, 3, 31, 23, 59, tzinfo=UTC)
    april = datetime(2024, 4, 1, tzinfo=UTC)
    runs = add_line_numbers(
        make_run("SUCCESS", 10, 1, march, 90),
        make_run("SUCCESS", 5, None, march, 10),
        make_run("FAILED", None, 2, march, -30),
        make_run("FAILED", 0, 0, april, 0),
        make_run("SUCCESS", 7, 0, None, 0),
    )
    expected = [
        ("etl", date(2024, 3, 1), 3, 1, 15, 3, 50.0, 90),
        ("etl", date(2024, 4, 1), 1, 1, 0, 0, 0.0, 0),
        ("etl", None, 1, 0, 7, 0, None, None),
    ]
    assert_rows(
        marts.load_job_health(spark, write_feeds(tmp_path, {"load_runs": runs})),
        expected,
    )


def test_line_chart_extents_ignore_unparseable_points(spark, tmp_path):
    arrivals = add_line_numbers(
        ("Alba", "2015", "40"),
        ("Alba", "2019", "75*"),
        ("Alba", "2023", ".."),
        ("Brio", "2020", "3"),
    )
    extents = insights.line_chart_extents(
        spark, write_feeds(tmp_path, {"annual_arrivals": arrivals})
    )
    assert_rows(extents, [("Alba", 2015, 2019, 0, 75), ("Brio", 2020, 2020, 0, 3)])


def test_net_migration_is_computed_independently_of_published_value(spark, feed):
    age_sex_df = feed(
        "age_sex_feed",
        *[("Arrivals", "20-24 years", "Male", "2020", "10")] * 2,
        ("Departures", " 20-29", "Male", "2020-07", "25*"),
        ("Net", "25-29 years", "Male", "2020", "3"),
        ("Departures", "65+ years", "TOTAL", "2020", "4"),
        ("Net", "0-4 years", "Female", "2021", "n/a"),
        *[("Arrivals", "80-84 years", "Male", "2020", "9000000000000000000")] * 2,
        ("arrivals", "0-4 years", "Male", "2020", "1"),
        ("Arrivals", "0-4 years", "Male", "2012", "1"),
    )
    expected = [
        (2020, "20-29 years", "Male", 20, 25, -5, 3),
        (2020, "70+ years", "Other", 0, 4, -4, None),
        (2021, "0-9 years", "Female", 0, 0, 0, 0),
    ]
    assert_rows(
        net_migration_by_age(age_sex_df, seeds.age_groups(spark), seeds.genders(spark)),
        expected,
    )
