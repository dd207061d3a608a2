import html
from datetime import date, time
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealertally.functions import periods
from dealertally.functions.html import decode_entities, text_lines
from dealertally.functions.money import accounting_text, percent_text
from dealertally.functions.text import matches_any_pattern, zero_pad
from dealertally.functions.times import (
    to_local_date,
    first_midnight_from,
    local_time_to_timestamp,
    is_before_local_time,
)
from tests.tables import utc, values


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_cases(column_fn, cases):
        input_df = spark.createDataFrame(pa.table({"x": list(cases)}))
        actual = input_df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_patterns_treat_asterisk_as_wildcard_and_underscore_as_literal(check):
    check(
        lambda x: matches_any_pattern(x, ["CT*TARIFF*", "CT_MANUAL*", "CT_ONE"]),
        {
            "CT_X_TARIFF_BACK": True,
            "CTARIFF": False,
            "CT_MANUAL_ADJ": True,
            "CTXMANUAL": False,
            "CT_ONE": True,
            None: None,
        },
    )


def test_zero_pad_does_not_truncate_long_numbers(check):
    check(lambda x: zero_pad(x, 4), {5: "0005", 9999: "9999", 12345: "12345"})


def test_accounting_text_rounds_half_away_from_zero(check):
    cases = {
        "1234.5000": "1,234.50",
        "-1234.5050": "(1,234.51)",
        "0.1250": "0.13",
        "-0.0010": "(0.00)",
        "0": "0.00",
    }
    check(accounting_text, {Decimal(amount): text for amount, text in cases.items()})


def test_percent_text_strips_only_trailing_decimal_zeros(check):
    check(
        percent_text,
        {
            Decimal("20.0000"): "20%",
            Decimal("17.5"): "17.5%",
            Decimal(0): "0%",
            Decimal("100.05"): "100.05%",
        },
    )


def test_period_predicates_require_exact_label_format(check):
    check(
        periods.is_monthly,
        {
            "April 2026 M": True,
            "APRIL 2026 M": False,
            "April 2026 M\n": False,
            "Apr 2026 M": False,
        },
    )
    check(
        periods.is_mid_monthly,
        {"APR26D": True, "APR26F": False, "apr26d": False, "APR2026D": False},
    )


def test_period_parsing_normalises_label_variants(spark):
    labels_df = spark.createDataFrame(
        pa.table({"label": [" april 2026 m", "APR2026D", "APR1926D", "Q3 2025", ""]})
    )
    parsed_df = periods.with_period_parts(labels_df, "label")
    assert values(parsed_df.where("kind IS NULL AND period_name IS NULL"), "label") == [
        "",
        "APR1926D",
        "Q3 2025",
    ]
    assert values(
        parsed_df.dropna(subset="kind"),
        "kind",
        "period_name",
        "month_code",
        "month_number",
        "week",
    ) == [
        ("MID MONTHLY", "APR26D", "APR2026", "042026", "D"),
        ("MONTHLY", "April 2026 M", "APR2026", "042026", None),
    ]


def test_month_ranges_handle_year_boundary():
    assert periods.get_previous_month_labels(date(2026, 2, 28), 3) == [
        "November 2025 M",
        "December 2025 M",
        "January 2026 M",
    ]
    assert periods.get_year_to_date_labels(date(2026, 2, 1)) == [
        "January 2026 M",
        "February 2026 M",
    ]
    assert periods.parse_monthly_label("December 2025 M") == date(2025, 12, 1)
    assert periods.parse_monthly_label("DEC25A") is None


def test_london_time_follows_daylight_saving(check):
    zone = "Europe/London"
    check(
        lambda x: to_local_date(x, zone),
        {
            utc("2026-01-05 23:30"): date(2026, 1, 5),
            utc("2026-07-05 23:30"): date(2026, 7, 6),
        },
    )
    check(
        lambda x: is_before_local_time(x, time(13, 30), zone),
        {utc("2026-01-05 13:29:59"): True, utc("2026-07-06 12:30"): False},
    )
    check(
        lambda x: local_time_to_timestamp(x, time(0, 1), zone),
        {date(2026, 7, 6): utc("2026-07-05 23:01"), None: None},
    )


def test_first_midnight_from_is_inclusive(check):
    check(
        first_midnight_from,
        {
            utc("2026-01-05"): date(2026, 1, 5),
            utc("2026-01-05 00:00:00.000001"): date(2026, 1, 6),
        },
    )


def test_decode_entities_matches_html_unescape(check):
    texts = [
        "&amp;lt;",
        "a &#39;b&#x2713;",
        "&#128512;",
        "&#146;",
        "&#0;",
        "&#xD800;",
        "&#99999999;",
        f"&#{'0' * 30}65; &#x{'0' * 30}42; &#{'9' * 30}; &#x{'F' * 30};",
        "&zzz; R&D &",
        "&Eacute;&rarr;;",
    ]
    check(decode_entities, {text: html.unescape(text) for text in texts})


def test_text_lines_splits_on_html_markup(check):
    check(
        text_lines,
        {
            "<P>one<BR/>two</P>": ["one", "two"],
            "a<script>if (1 < 2) '</p>'</script>b<!-- <p>x</p> -->c<STYLE>p {}</STYLE>": [
                "a",
                "b",
                "c",
            ],
            '<a title="1 > 0">link</a>': ["link"],
            "&lt;b&gt; and 1 < 2": ["<b> and 1 < 2"],
            "<p>&nbsp;</p><p>&nbsp;padded </p>": ["padded"],
        },
    )
