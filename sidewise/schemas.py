"""Explicit schemas for the flat tables, nested upstream records and captured API responses.

Explicit schemas avoid an inference pass and prevent type drift between batches: the upstream API
serializes the same average field as ``43`` on one page and ``57.5`` on the next.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the keyword fields, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STANDING = struct(
    wins=LONG,
    losses=LONG,
    ties=LONG,
    wp=LONG,
    ap=LONG,
    sp=LONG,
    high_score=LONG,
    average_points=DOUBLE,
    total_points=LONG,
)

# Flat tables, one row per id.

EVENTS = struct(
    id=LONG,
    sku=TEXT,
    name=TEXT,
    start=TIME,
    end=TIME,
    level=TEXT,
    ongoing=FLAG,
    awards_finalized=FLAG,
    season_id=LONG,
    program_id=LONG,
)
TEAMS = struct(
    id=LONG,
    number=TEXT,
    team_name=TEXT,
    robot_name=TEXT,
    organization=TEXT,
    registered=FLAG,
    grade=TEXT,
    region=TEXT,
    postcode=TEXT,
    city=TEXT,
    program_id=LONG,
)
MATCH_HEADER = struct(
    id=LONG,
    round=LONG,
    instance=LONG,
    matchnum=LONG,
    scheduled=TIME,
    started=TIME,
    field=TEXT,
    scored=FLAG,
    name=TEXT,
    updated_at=TIME,
    event_id=LONG,
    event_code=TEXT,
    division_id=LONG,
)
MATCHES = struct(
    MATCH_HEADER,
    red_score=LONG,
    red_0_id=LONG,
    red_0_name=TEXT,
    red_1_id=LONG,
    red_1_name=TEXT,
    blue_score=LONG,
    blue_0_id=LONG,
    blue_0_name=TEXT,
    blue_1_id=LONG,
    blue_1_name=TEXT,
)
RANKINGS = struct(
    struct(id=LONG, rank=LONG),
    _STANDING,
    event_id=LONG,
    event_name=TEXT,
    event_code=TEXT,
    division_id=LONG,
    team_id=LONG,
    team_name=TEXT,
    team_code=TEXT,
)
TABLES = {"events": EVENTS, "teams": TEAMS, "matches": MATCHES, "rankings": RANKINGS}

# Official ranking statistics, in report column order.
STANDING_COLUMNS = ("rank", *_STANDING.names)

# Nested records as returned by the upstream API. Timestamps are ISO-8601 strings.

_ID = struct(id=LONG)
_NAMED_REFERENCE = struct(id=LONG, name=TEXT, code=TEXT)
_ADDRESS = struct(
    venue=TEXT,
    address_1=TEXT,
    address_2=TEXT,
    city=TEXT,
    region=TEXT,
    postcode=TEXT,
    country=TEXT,
    coordinates=struct(lat=DOUBLE, lon=DOUBLE),
)
_ALLIANCE = struct(
    color=TEXT, score=LONG, teams=ArrayType(struct(team=struct(id=LONG, name=TEXT)))
)

EVENT_RECORD = struct(
    id=LONG,
    sku=TEXT,
    name=TEXT,
    start=TEXT,
    end=TEXT,
    level=TEXT,
    ongoing=FLAG,
    awards_finalized=FLAG,
    season=_ID,
    program=_ID,
    location=struct(region=TEXT),
)
TEAM_RECORD = struct(
    id=LONG,
    number=TEXT,
    team_name=TEXT,
    robot_name=TEXT,
    organization=TEXT,
    location=_ADDRESS,
    registered=FLAG,
    program=_NAMED_REFERENCE,
    grade=TEXT,
)
MATCH_RECORD = struct(
    id=LONG,
    round=LONG,
    instance=LONG,
    matchnum=LONG,
    scheduled=TEXT,
    started=TEXT,
    field=TEXT,
    scored=FLAG,
    name=TEXT,
    updated_at=TEXT,
    event=struct(id=LONG, code=TEXT),
    division=_ID,
    alliances=ArrayType(_ALLIANCE),
)
RANKING_RECORD = struct(
    struct(
        id=LONG,
        event=_NAMED_REFERENCE,
        division=_NAMED_REFERENCE,
        rank=LONG,
        team=_NAMED_REFERENCE,
    ),
    _STANDING,
)
RECORDS = {
    "events": EVENT_RECORD,
    "teams": TEAM_RECORD,
    "matches": MATCH_RECORD,
    "rankings": RANKING_RECORD,
}

# Feeds: parsed records, with ``seq`` giving the fetch order.

_FETCH_METADATA = struct(seq=LONG, fetched_at=TIME)
_DIVISION_FETCH_METADATA = struct(
    _FETCH_METADATA, req_event_id=LONG, req_division_id=LONG
)

EVENT_FEED = struct(_FETCH_METADATA, EVENT_RECORD)
TEAM_FEED = struct(_FETCH_METADATA, TEAM_RECORD)
MATCH_FEED = struct(_DIVISION_FETCH_METADATA, MATCH_RECORD)
RANKING_FEED = struct(_DIVISION_FETCH_METADATA, RANKING_RECORD)
ATTENDANCE = struct(event_id=LONG, team_id=LONG)

# Captured API traffic: paginated requests and their raw responses.

REQUESTS = struct(
    request_id=LONG,
    resource=TEXT,
    event_id=LONG,
    division_id=LONG,
    url=TEXT,
    requested_at=TIME,
)
RESPONSES = struct(
    response_id=LONG,
    request_id=LONG,
    resource=TEXT,
    url=TEXT,
    fetched_at=TIME,
    status=LONG,
    body=TEXT,
)

# Recorded API responses for replay, by URL and attempt number.

ANSWERS = struct(answer_id=LONG, url=TEXT, attempt=LONG, status=LONG, body=TEXT)
