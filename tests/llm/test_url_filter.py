"""URL filtering as of fetch time, checked against hand-written cases and a log replay. All URLs are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from statmart.llm import url_filter
from statmart.llm.queries import page_verdicts, read_table
from statmart.llm.url_filter import apply_blocklist, validity_intervals
from statmart.operators.joins import join_lookup
from statmart.session import create_local_df
from tests.compare import assert_rows
from tests.llm.helpers import with_extra_columns


def day(number):
    return (
        None
        if number is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=number)
    )


@pytest.fixture(scope="module")
def entries(spark):
    schema = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
    return lambda rows: create_local_df(
        spark, [(*row[:3], *map(day, row[3:])) for row in rows], schema
    )


@pytest.fixture(scope="module")
def captures(spark):
    schema = "url string, day int, fetched_at timestamp"
    return lambda rows: create_local_df(
        spark, [(*row, day(row[1])) for row in rows], schema
    ).repartition(3)


def test_entry_is_valid_until_superseded_in_its_list_or_expired(entries):
    log = [
        *[("a", "x.test", "block", 1, None), ("a", "*.X.test.", "remove", 3, None)],
        *[
            ("a", "x.test/", "BLOCK", 5, 7),
            ("a", "x.test", "block", 5, 6),
            ("a", "x.test", "allow", 5, None),
        ],
        *[("b", "x.test", "allow", 2, None)] * 2,
        *[("b", "y.test", "block", 4, 4), ("a", None, "block", 1, None)],
        *[("a", "x.test", "ponder", 2, None), ("a", "x.test", "allow", None, None)],
    ]
    base_timestamp = int(day(0).timestamp())
    day_offset_exprs = (
        f"(unix_seconds({column}) - {base_timestamp}) DIV 86400"
        for column in ("valid_from", "valid_to")
    )
    select_exprs = "list_name", "pattern", "action", *day_offset_exprs
    expected = [("a", "x.test", "block", 1, 3), ("a", "x.test", "block", 5, 7)]
    expected.append(("b", "x.test", "allow", 2, None))
    assert_rows(validity_intervals(entries(log)).selectExpr(*select_exprs), expected)


def test_urls_match_on_whole_host_labels_and_path_segments(entries, captures):
    log = [("a", "bad.test", "block", 1, 9), (None, "bad.test/ok", "allow", 3, None)]
    log.append(("a", "[::1]", "block", 1, None))
    blocked = [
        *[
            (f"HTTPS://good.test@{'sub.' * 5000}Bad.Test.:8080/{'x/' * 5000}?ok", 5),
            ("http://[::1]:80/", 5),
        ],
        *[
            ("bad.test", 1),
            ("//bad.test/ok", 2),
            ("http://bad.test/okay", 5),
            ("http://bad.test?/ok", 5),
        ],
    ]
    allowed = [
        *[("http://bad.test", 0), ("http://bad.test", 9), ("http://bad.test", None)],
        *[(None, 5), ("", 5), ("", 5)],
        *[
            ("http://notbad.test", 5),
            ("http://bad.test.org/bad.test", 5),
            ("http://m.bad.test//ok/1#top", 3),
        ],
    ]
    input_df = with_extra_columns(
        captures(blocked + allowed), "Blocked", "rule", "probe"
    )
    result_df = apply_blocklist(input_df, entries(log))
    assert result_df.columns == [
        "url",
        "day",
        "fetched_at",
        "probe",
        "a.b c",
        "blocked",
        "rule",
    ]
    assert_rows(
        result_df.select("url", "day", "blocked"),
        [(*row, row in blocked) for row in blocked + allowed],
    )


def test_urls_are_normalized_before_matching(entries, captures):
    patterns = [
        "bad.test/adult",
        "bücher.test",
        "xn--caf-dma.test/%c3%a9",
        "evil.test",
        "old.test/%E9",
    ]
    log = [("a", pattern, "block", 1, None) for pattern in patterns]
    log.append(("a", "evil.test/ok", "allow", 1, None))
    blocked = [
        *(
            "bad.test/%61dult",
            "bad.test/./adult",
            "bad.test/x/../adult",
            "bad.test/x/%2E%2e/adult/%zz",
        ),
        *(
            "bad.test/../../adult",
            "bad.test/adult//..",
            f"bad.test/{'x/' * 9000}{'../' * 9000}adult",
        ),
        *("b%61d.test/adult", "xn--bcher-kva.test", "www.BÜCHER。test", "café.test/é"),
        *("evil.test/ok/../bad", "evil.test/ok%2Fx", "old.test/%E9"),
    ]
    allowed = [
        "bad.test/adult/..",
        "bad.test/%2561dult",
        "evil.test/x/../ok",
        "old.test/%E8",
    ]
    result_df = apply_blocklist(
        captures([(url, 5) for url in blocked + allowed]), entries(log)
    )
    assert_rows(
        result_df.select("url", "blocked"),
        [(url, url in blocked) for url in blocked + allowed],
    )


def test_entry_with_query_string_matches_only_urls_with_its_parameters(
    entries, captures
):
    actions = {"v=abc": "block", "v=abc&e=1": "allow"}
    log = [
        ("a", f"video.test/watch?{query}", action, 1, None)
        for query, action in actions.items()
    ]
    blocked = ["/watch?v=abc", "/watch/?t=9&v=%61bc#top", "/watch?v=abc&e=2"]
    allowed = [
        "/watch",
        "/watch?v=other",
        "/watch?v=abcd",
        "/watch/x?v=abc",
        "?v=abc",
        "/watch?e=1&v=abc",
    ]
    result_df = apply_blocklist(
        captures([(f"video.test{suffix}", 5) for suffix in blocked + allowed]),
        entries(log),
    )
    expected = [
        (f"video.test{suffix}", suffix in blocked) for suffix in blocked + allowed
    ]
    assert_rows(result_df.select("url", "blocked"), expected)


def test_sample_pages_are_blocked_while_their_site_is_listed(
    spark, sample_dir, entries
):
    pages = read_table(spark, sample_dir, "pages")
    hosts = {
        page.page_id: urlsplit(page.url).hostname
        for page in pages.select("page_id", "url").collect()
    }
    ((site, _),) = Counter(hosts.values()).most_common(1)
    timestamped_pages = pages.withColumn(
        "fetched_at", F.when(F.col("page_id") % 4 > 0, day(5)).otherwise(day(9))
    )
    result_df = page_verdicts(timestamped_pages, entries([("a", site, "block", 1, 9)]))
    expected = [
        (page_id, page_id % 4 > 0 and f".{host}".endswith(f".{site}"))
        for page_id, host in hosts.items()
    ]
    assert_rows(result_df.select("page_id", "blocked"), expected)


def test_results_match_log_replay_with_skewed_hosts(entries, captures, as_if_large):
    rng = random.Random(1)
    hosts = [f"{subdomain}{site}.test" for site in "abc" for subdomain in ("", "m.")]
    patterns = [host + path for host in hosts for path in ("", "/x", "/x/y", "/z")]
    actions = ["block", "allow", "remove"]
    log = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(actions),
            listed_day,
            rng.choice([None, listed_day + 30]),
        )
        for listed_day in range(150)
    ]
    skewed_urls = [*patterns, *["m.a.test/x/y"] * len(patterns)]
    capture_rows = [
        (f"https://{rng.choice(skewed_urls)}", rng.randrange(170)) for _ in range(3000)
    ]

    def replay_log(url, fetch_day):
        latest_entries = {
            (name, pattern): (action, end)
            for name, pattern, action, start, end in log
            if start <= fetch_day
        }
        normalized_url = url.replace("//", ".") + "/"
        matching_rules = [
            (-pattern.count("."), -pattern.count("/"), action != "block", name, pattern)
            for (name, pattern), (action, end) in latest_entries.items()
            if action != "remove"
            and (end is None or fetch_day < end)
            and f".{pattern}/" in normalized_url
        ]
        *_, is_allowed, name, pattern = min(matching_rules, default=(True, None, None))
        return url, fetch_day, not is_allowed, name, pattern

    result_df = apply_blocklist(captures(capture_rows), entries(log))
    columns = "url", "day", "blocked", "rule.list_name", "rule.pattern"
    assert_rows(
        result_df.select(*columns), [replay_log(*capture) for capture in capture_rows]
    )


def test_join_fanout_is_bounded_for_long_entry_history(
    entries, captures, as_if_large, monkeypatch
):
    # The entry's action changes every hour, over a period that spans the Unix epoch.
    days = range(-19_823, -19_623)
    actions = ["block", "allow", "remove", "block", "remove"]
    hours = range(24 * days.start, 24 * days.stop)
    log = [("a", "hot.test", actions[hour % 5], hour / 24, None) for hour in hours]
    joined_dfs = []

    def join_spy(*args, **kwargs):
        joined_dfs.append(join_lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(url_filter, "join_lookup", join_spy)
    result_df = apply_blocklist(
        captures([("hot.test", fetch_day) for fetch_day in days]), entries(log)
    )
    assert_rows(
        result_df.select("day", "blocked"),
        [(fetch_day, actions[24 * fetch_day % 5] == "block") for fetch_day in days],
    )
    assert joined_dfs[0].count() < 30 * len(days)


def test_empty_tables(entries, captures):
    empty_blocklist = entries([]).drop("expires_at")
    assert_rows(
        apply_blocklist(captures([("http://a.test", 1)]), empty_blocklist).select(
            "blocked"
        ),
        [(False,)],
    )
    assert apply_blocklist(
        captures([]), entries([("a", "a.test", "block", 1, None)])
    ).isEmpty()
