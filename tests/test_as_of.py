"""Test the as-of join against a brute-force scan of all changes."""

from datetime import date, timedelta

import pytest

from dosemart.operators.as_of import join_as_of
from dosemart.operators.frames import literal_frame
from dosemart.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("limit", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_joins_latest_change_on_or_before_row_date(spark, configure, how, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    days = [date(1969, 11, 1) + timedelta(offset) for offset in range(200)]
    change_dates = {
        "daily": days[5:150],
        "rare": [days[28], days[29], days[160]],
        None: [days[61]],
    }
    changes = [
        (site, day, str(day))
        for site, site_dates in change_dates.items()
        for day in site_dates
    ]
    lookup_dates = [
        None,
        date(1900, 1, 1),
        date.max,
        *days[:100],
        *days[158:],
        days[70],
    ]
    rows = list(
        enumerate(
            (site, day) for site in (*change_dates, "never") for day in lookup_dates
        )
    )
    joined = join_as_of(
        literal_frame(
            spark,
            [(row_id, *row) for row_id, row in rows],
            "number int, site string, day date",
        ),
        literal_frame(spark, changes, "site string, day date, since string"),
        "site",
        how,
    )

    def get_latest_change_date(site, day):
        return max(
            (
                str(change_date)
                for change_date in change_dates.get(site, ())
                if day and change_date <= day
            ),
            default=None,
        )

    expected = [
        (row_id, *row, get_latest_change_date(*row))
        for row_id, row in rows
        if how == "left" or row[0] in change_dates
    ]
    assert collect_sorted_rows(joined) == expected
