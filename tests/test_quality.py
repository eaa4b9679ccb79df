"""Tests for data quality checks, quality gates, the load log and approximation accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from changeloom import schema
from changeloom.quality import counts, data_tests, monitoring, queries
from changeloom.sources.feeds import Feeds
from tests.builders import make_df, collect_sorted_rows, run_at, get_sample_dir


@pytest.fixture(params=["sample", "awkward"])
def feeds(request, spark, awkward):
    sample_feeds = Feeds(spark, get_sample_dir("sf0.01"))
    return sample_feeds if request.param == "sample" else awkward.feeds


def test_each_data_test_kind_reports_failure_count_and_failing_rows(spark):
    child_rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (9, "b"),
        (9, "A"),
        (None, None),
        (None, "c"),
    ]
    tables = {
        "child": make_df(spark, child_rows, "parent_id int, tag string"),
        "parent": make_df(spark, [[1], [1], [None]], "id bigint"),
    }
    tests = [
        *data_tests.accepted_values("child", "tag", ["a", "c"]),
        *data_tests.not_null("child", "parent_id", severity=data_tests.WARN),
        *data_tests.relationship("child", "parent_id", "parent", "id"),
        *data_tests.unique("child", "tag"),
    ]
    assert collect_sorted_rows(
        data_tests.run_tests(tables, tests), "test_kind", "failures", "outcome"
    ) == [
        ("accepted_values", 2, "ERROR"),
        ("not_null", 2, "WARN"),
        ("relationships", 2, "ERROR"),
        ("unique", 2, "ERROR"),
    ]
    assert [data_tests.get_failing_rows(tables, test).count() for test in tests] == [
        3,
        2,
        2,
        4,
    ]


def test_composite_key_uniqueness_is_checked_across_all_key_columns(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, None), (2, None)]
    tables = {"t": make_df(spark, rows, "a int, b string")}
    tests = data_tests.primary_key("t", "a", "b")
    report_df = data_tests.run_tests(tables, tests)
    assert collect_sorted_rows(report_df, "column_name", "failures") == [
        ("a", 0),
        ("a, b", 1),
        ("b", 2),
    ]
    assert (
        collect_sorted_rows(data_tests.get_failing_rows(tables, tests[-1])) == rows[-2:]
    )


def test_errors_are_raised_but_warnings_are_not(spark, inbox):
    inbox.put(schema.CUSTOMERS, 1, email=None)
    report_df = queries.data_tests_report(spark, inbox.root, enforce=True)
    assert collect_sorted_rows(report_df.groupBy("outcome").count()) == [
        ("PASS", 9),
        ("WARN", 1),
    ]

    inbox.put(schema.ORDERS, 1, customer_id=2, status="Open")
    with pytest.raises(
        data_tests.DataTestError, match="relationships on ORDERS.customer_id: 1"
    ):
        queries.data_tests_report(spark, inbox.root, enforce=True)


def test_row_count_check_reports_all_tables_below_minimum(inbox):
    inbox.put(schema.ORDERS, 1)
    inbox.put(schema.PRODUCTS, 1)
    sources = [schema.CUSTOMERS, schema.PRODUCTS, schema.ORDERS]
    with pytest.raises(counts.MinimumRowCountError) as exc_info:
        counts.enforce_min_row_counts(
            counts.get_row_counts(inbox.feeds, sources, {schema.ORDERS: 5})
        )
    assert (
        str(exc_info.value)
        == "CUSTOMERS has 0 rows, needs 1; ORDERS has 1 rows, needs 5"
    )


def test_load_log_has_no_duplicates(inbox, warehouse):
    for hour in (1, 30):
        inbox.put(schema.ERP_EMPLOYEES, 1, "U", hour, salary=None if hour == 30 else 1)
        load_log = monitoring.log_loads(
            warehouse, inbox.feeds.read(schema.ENVELOPES), run_at(hour)
        )
    assert collect_sorted_rows(load_log.read(), "day(event_date)", "status") == [
        (1, "SUCCESS"),
        (2, "FAILED"),
    ]


def test_load_split_across_files_is_logged_as_single_entry(inbox, warehouse):
    for hour in (1, 2):
        inbox.put(schema.ERP_EMPLOYEES, hour, loaded=0)
        load_log = monitoring.log_loads(
            warehouse, inbox.feeds.read(schema.ENVELOPES), run_at(hour)
        )
    assert collect_sorted_rows(load_log.read(), "row_count") == [(2,)]


def test_column_profile_distinguishes_null_from_empty_string(spark):
    df = make_df(
        spark,
        [(1, "", None), (1, None, None), (2, " ", None)],
        "a int, b string, c int",
    )
    profile = collect_sorted_rows(monitoring.profile_columns(df))
    assert profile == [("a", 3, 3, 2), ("b", 3, 2, 2), ("c", 3, 0, 0)]


def test_lag_percentiles_are_within_rank_error_tolerance(feeds):
    lags = defaultdict(list)
    for feed in schema.CHANGE_FEEDS:
        for row in set(
            feeds.read(feed).select(*schema.CHANGE_COLUMNS).dropna().collect()
        ):
            lag = row.loaded_at - row.commit_ts
            lags[feed, f"{row.loaded_at:%Y-%m}"].append(lag.days * 86_400 + lag.seconds)

    actual = queries.load_lag_percentiles(feeds.spark, feeds.root).collect()
    assert sorted((row.feed, row.load_month) for row in actual) == sorted(lags)
    for row in actual:
        sorted_lags = sorted(lags[row.feed, row.load_month])
        assert (row.change_count, row.max_lag) == (len(sorted_lags), sorted_lags[-1])
        for name, quantile in monitoring.LAG_PERCENTILES.items():
            ranks = range(
                bisect_left(sorted_lags, row[name]) + 1,
                bisect_right(sorted_lags, row[name]) + 1,
            )
            rank_error = min(
                (abs(rank - quantile * len(sorted_lags)) for rank in ranks),
                default=math.inf,
            )
            assert rank_error <= 0.002 * len(sorted_lags) + 1


def test_approx_distinct_key_counts_are_within_tolerance(feeds):
    exact_counts = {}
    for table in schema.TYPED_TABLES:
        ids_by_day, seen_ids = defaultdict(list), set()
        for loaded_at, row_id in (
            feeds.changes(table).select("loaded_at", table.key).collect()
        ):
            ids_by_day[loaded_at.date()].append(row_id)
        for day, ids in sorted(ids_by_day.items()):
            seen_ids.update(ids)
            exact_counts[table.feed, day] = (len(ids), len(set(ids)), len(seen_ids))

    actual = queries.daily_changed_keys_approx(feeds.spark, feeds.root).collect()
    assert sorted((row.feed, row.load_date) for row in actual) == sorted(exact_counts)
    for row in actual:
        row_count, *key_counts = exact_counts[row.feed, row.load_date]
        assert row.row_count == row_count
        for estimate, count in zip(
            (row.approx_keys, row.approx_keys_to_date), key_counts
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count)
