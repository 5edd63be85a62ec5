"""Edge case tests for the column expression helpers."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfold.functions import bands, dates, formats, numbers
from tallyfold.functions.columns import flag, lookup
from tallyfold.sources.tables import create_local_table


def evaluate_columns(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def at(text):
    return dates.timestamp_literal(datetime.fromisoformat(text))


def test_calendar_differences_count_boundaries_rather_than_elapsed_time(spark):
    start = at("2024-01-31 23:50")
    end = at("2024-02-01 00:10")
    diff_fns = (
        dates.calendar_days_between,
        dates.clock_hours_between,
        dates.calendar_months_between,
        dates.elapsed_days,
    )
    assert evaluate_columns(spark, *[diff_fn(start, end) for diff_fn in diff_fns]) == [
        1,
        1,
        1,
        0,
    ]
    assert evaluate_columns(spark, *[diff_fn(end, start) for diff_fn in diff_fns]) == [
        -1,
        -1,
        -1,
        0,
    ]


def test_lookback_clamps_to_end_of_shorter_month(spark):
    start = dates.lookback_start(datetime(2024, 5, 31), months=3)
    assert evaluate_columns(spark, start) == [datetime(2024, 2, 29)]


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    timestamp = datetime(2024, 5, 31, 1, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate_columns(spark, dates.timestamp_literal(timestamp)) == [
        datetime(2024, 5, 30, 23)
    ]


def test_weeks_start_on_monday(spark):
    weeks = [
        dates.week_start(at(text))
        for text in ("2024-05-26 23:59:59", "2024-05-27 00:00")
    ]
    assert evaluate_columns(spark, *weeks) == [date(2024, 5, 20), date(2024, 5, 27)]


def test_division_by_zero_does_not_raise(spark):
    one, zero = lit(1), lit(0)
    ratio_fns = (
        numbers.ratio,
        numbers.percent,
        numbers.divide_money,
        numbers.ratio_or_zero,
    )
    assert evaluate_columns(
        spark, *[ratio_fn(one, zero) for ratio_fn in ratio_fns]
    ) == [None, None, None, 0.0]


def test_half_cents_round_away_from_zero(spark):
    odd_cents = range(-2001, 2001, 2)
    amounts = create_local_table(
        spark, [(Decimal(c) / 100,) for c in odd_cents], "amount decimal(12,2)"
    )
    halves = amounts.select(F.round(numbers.divide_money("amount", lit(2)), 2))
    expected = [(c + (1 if c > 0 else -1)) / 200 for c in odd_cents]
    assert sorted(row[0] for row in halves.collect()) == expected


@pytest.mark.parametrize(
    ("text", "number"),
    [(" 12.5 ", 12.5), ("+.5", 0.5), ("5.", 5.0), ("-1e2", -100.0), ("0", 0.0)]
    + [
        (text, None)
        for text in ("", " ", "n/a", "NaN", "Infinity", "-", "1,234.50", "1e999")
    ]
    + [(text, None) for text in ("0x10", "1d", "12\n", "\t3", "٣", None)],
)
def test_parses_only_finite_decimal_strings(spark, text, number):
    assert evaluate_columns(
        spark, numbers.parse_finite_number(lit(text).cast("string"))
    ) == [number]


def test_boundary_value_is_assigned_to_configured_band(spark):
    value, edges = lit(50), [50, 200]
    band_numbers = [
        bands.band_number(value, edges, edge_goes_lower=use_lower)
        for use_lower in (True, False)
    ]
    assert evaluate_columns(spark, *band_numbers) == [1, 2]


def test_grid_index_matches_edges_despite_floating_point_error(spark):
    value = col("id") / 100
    grid_index = bands.grid_index(value, value * 100, lambda index: index / 100)
    assert spark.range(101).filter(grid_index != col("id")).isEmpty()


def test_formatters_round_half_to_even(spark):
    formatted = evaluate_columns(
        spark,
        formats.format_percent(lit(1 / 32), 2),
        formats.format_percent(lit(3 / 32), 2),
        formats.format_percent(lit(0.0), 4),
        formats.format_decimal(lit(0.81205), 4),
        formats.format_decimal(lit(None).cast("double"), 4),
        formats.format_count(lit(1234567)),
    )
    assert formatted == ["3.12%", "9.38%", "0.0000%", "0.8120", None, "1,234,567"]


def test_flag_and_lookup_handle_nulls_and_missing_keys(spark):
    null = lit(None).cast("string")
    columns = [flag(null == "x"), lookup(null, {"x": 1}), lookup(lit("X"), {"x": 1})]
    assert evaluate_columns(spark, *columns) == [0, None, None]
