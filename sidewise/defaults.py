"""Default league settings, used unless the caller overrides them."""

from datetime import date, datetime, timezone

COLORS = ("red", "blue")
SLOTS_PER_SIDE = 2
QUALIFICATION_ROUND = 2

# Default scope of a refresh.
REGION = "South Carolina"
SINCE = datetime(2023, 1, 1, tzinfo=timezone.utc)
GRADES = ("High School",)
DIVISIONS = (1,)

# An event is fetched from LEAD_DAYS before its end until GRACE_DAYS after it.
LEAD_DAYS = 2
GRACE_DAYS = 2

PAGE_SIZE = 250
# Ids with the same value of id // IDS_PER_REQUEST are batched into one request.
IDS_PER_REQUEST = 250

# Ratings that differ by no more than this are tied.
RATING_TIE_TOLERANCE = 1e-6

SERVICE_URL = "https://results.league.example/v1"
AUTUMN_TERM = (
    datetime(2023, 9, 1, tzinfo=timezone.utc),
    datetime(2024, 1, 13, tzinfo=timezone.utc),
)

# Fixed as-of date for the built-in queries, so that their results are reproducible.
SNAPSHOT_DAY = date(2024, 1, 15)
