"""Rolling month arithmetic of the report windows."""

from datetime import datetime

import pytest

from rackline.functions.dates import month_cutoff


@pytest.mark.parametrize(
    "as_of, months, expected",
    [
        ("2025-01-15 10:30", 2, "2024-11-15 10:30"),
        ("2025-03-31 10:30", 1, "2025-03-03 10:30"),
        ("2024-03-31 10:30", 1, "2024-03-02 10:30"),
        ("2024-02-29 10:30", 12, "2023-03-01 10:30"),
        ("2025-01-15 10:30", 0, "2025-01-15 10:30"),
        ("2026-01-01 00:00", 12, "2025-01-01 00:00"),
        ("2025-12-31 23:59", 10, "2025-03-03 23:59"),
    ],
)
def test_month_cutoff_rolls_missing_days_forward(as_of, months, expected):
    got = month_cutoff(datetime.fromisoformat(as_of), months)
    assert got == datetime.fromisoformat(expected)


def test_negative_months_are_rejected():
    with pytest.raises(ValueError):
        month_cutoff(datetime(2025, 1, 1), -1)


def test_window_keeps_sales_after_as_of_and_missing_times(spark):
    from rackline.functions.dates import sold_on_or_after

    as_of = datetime(2025, 1, 15, 10, 30)
    cutoff = month_cutoff(as_of, 0)
    df = spark.createDataFrame(
        [(1, datetime(2025, 1, 15, 10, 29, 59)), (2, datetime(2025, 1, 15, 10, 30)),
         (3, datetime(2030, 1, 1)), (4, None)],
        "id long, sold_at timestamp_ntz",
    )
    kept = sorted(r[0] for r in df.where(sold_on_or_after(df.sold_at, as_of, cutoff)).collect())
    assert kept == [2, 3, 4]
