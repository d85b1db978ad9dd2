"""Default parameters of the jobs: the analytics clock, the schedule week and lookup keys."""

import datetime as dt

# The analytics "now": 2026-06-01 00:00 UTC.
AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
RANGE_DAYS = 30
# The schedule week (a Monday) and the roster day looked at by the driver page.
WEEK_START = dt.date(2026, 5, 11)
AGENDA_DATE = dt.date(2026, 5, 13)
# Lookups of one car and one account.
CAR_ID = 1
USER_ID = 1
# Roster search: the exact date and the week given alongside it, and the driver text.
TRIP_DATE = dt.date(2026, 5, 13)
TRIP_SEARCH_WEEK = dt.date(2026, 5, 4)
DRIVER_SEARCH = "khun"
# The booking period whose Monday weeks the schedule export writes.
EXPORT_FIRST_MONDAY = dt.date(2024, 7, 1)
EXPORT_LAST_MONDAY = dt.date(2026, 6, 29)
