"""Test gap filling for daily and hourly time series."""

import pytest
from pyspark.sql.functions import expr

from clubmart.operators.periods import DAY, HOUR, fill_gaps
from tests.support import assert_rows, make_df

# Each entry is (step, index-to-period SQL expression, period-to-index SQL expression).
CALENDARS = {
    "days": (DAY, "date_from_unix_date(number)", "unix_date(period)"),
    "hours": (
        HOUR,
        "timestamp_seconds(number * 3600)",
        "unix_seconds(period) div 3600",
    ),
}


@pytest.mark.parametrize("hold", [False, True])
@pytest.mark.parametrize("calendar", CALENDARS)
def test_fill_gaps_emits_each_period_once_for_short_and_long_gaps(
    spark, calendar, hold
):
    step, period_expr, index_expr = CALENDARS[calendar]
    observed = [-2, -1, 998, 1998, 2999, 12_000]
    series = make_df(spark, "number int", [(index,) for index in observed])
    filled = fill_gaps(
        series.withColumn("period", expr(period_expr)), "period", step, hold
    )

    def expected_value(index):
        return (
            max(i for i in observed if i <= index)
            if hold or index in observed
            else None
        )

    expected = [
        (index, expected_value(index)) for index in range(observed[0], observed[-1] + 1)
    ]
    assert_rows(filled.selectExpr(f"{index_expr} AS place", "number"), expected)
