"""Generate a small synthetic league dataset with frequent data quality problems.

IDs are drawn from narrow ranges so that duplicates, ties and key collisions are common. The malformed
response bodies and unusual names are also synthetic.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from sidewise import schemas
from sidewise.defaults import SERVICE_URL

FILE_SCHEMAS = {
    **{f"stored_{name}": schema for name, schema in schemas.TABLES.items()},
    "event_feed": schemas.EVENT_FEED,
    "team_feed": schemas.TEAM_FEED,
    "match_feed": schemas.MATCH_FEED,
    "ranking_feed": schemas.RANKING_FEED,
    "attendance": schemas.ATTENDANCE,
    "api_requests": schemas.REQUESTS,
    "api_pages": schemas.RESPONSES,
    "service_answers": schemas.ANSWERS,
}

IDS = {
    "events": [*range(-1, 22), 2**53 + 1],
    "teams": [*range(-2, 26), 2**53 + 1, 2**53 + 2],
    "matches": list(range(500)),
    "rankings": list(range(500)),
}
TEXTS = [
    "",
    " ",
    "Gears",
    "gears ",
    " GEARS",
    "\tGears",
    'a "b" \\ c',
    "two\nlines",
    "Ärzte 🤖",
    "ｚ",
    "007",
    "null",
]
FIELD_CHOICES = {
    "color": ["red", "blue", "red", "blue", "Red", "green"],
    "region": ["South Carolina"] * 6
    + ["south carolina", "South Carolina ", "Elsewhere"],
    "grade": ["High School"] * 3 + ["high school", "Middle School"],
    "round": [1, 2, 2, 2, 2, 3, 5],
    "division_id": [1, 1, 1, 2],
    "season_id": [1, 2],
    "rank": list(range(16)),
    "score": [0, 0, 10, 10, 25, 37, 64, 120, -5],
}
INVALID_TIMESTAMPS = [
    "",
    "TBD",
    "0000-00-00T00:00:00+00:00",
    "2024-02-30T10:00:00Z",
    "2024-01-05",
    "2024-01-05T10:00:00",
]
TIME_FIELDS = ("start", "end", "scheduled", "started", "updated_at")
NON_NULLABLE_FIELDS = ("fetched_at", "req_event_id", "req_division_id", "requested_at")


def generate_tables(seed):
    """Generate the rows of every table in a data directory, keyed by table name."""
    generator = _LeagueGenerator(seed)
    tables = {f"stored_{name}": generator.stored(name) for name in schemas.TABLES}
    for resource, feed_name in zip(
        schemas.TABLES, ("event_feed", "team_feed", "match_feed", "ranking_feed")
    ):
        tables[feed_name] = generator.feed(resource, FILE_SCHEMAS[feed_name])
    tables["attendance"] = [
        generator.record(schemas.ATTENDANCE)
        | {"event_id": generator.pick(IDS["events"])}
        for _ in range(150)
    ]
    tables["api_requests"], tables["api_pages"] = generator.capture()
    tables["service_answers"] = generator.recording(tables["api_requests"])
    return tables


def write(data_dir, tables):
    """Write the tables to a data directory as Parquet files. Omitted tables are written empty."""
    for name, schema in FILE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


class _LeagueGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def stored(self, resource):
        ids = self.random.sample(IDS[resource], len(IDS[resource]) * 3 // 4)
        return [
            self.record(schemas.TABLES[resource]) | {"id": record_id}
            for record_id in ids
        ]

    def feed(self, resource, schema):
        rows = [
            self.identified(resource, schema) | {"seq": seq}
            for seq in range(len(IDS[resource]) * 3)
        ]
        return self.repeated(rows)

    def capture(self):
        requests, pages = [], []
        for request_id in range(60):
            resource = self.pick([*schemas.TABLES, "matches", "awards"])
            urls = [
                f"https://league.example/{resource}?page={page}"
                for page in range(1, self.random.randint(2, 4))
            ]
            request = {"request_id": request_id, "resource": resource, "url": urls[0]}
            requests.append(self.record(schemas.REQUESTS) | request)
            for page_number, (url, next_url) in enumerate(
                zip(urls, [*urls[1:], self.pick([None] * 7 + urls[:1])]), 1
            ):
                for _ in range(self.pick([0, 2, 2] + [1] * 12)):
                    metadata = {
                        "request_id": request_id,
                        "resource": resource,
                        "url": url,
                        "fetched_at": self.instant(),
                    }
                    pages.append(
                        metadata | self.response(resource, page_number, next_url)
                    )
        self.random.shuffle(pages)
        return requests[:-1], self.repeated(
            [page | {"response_id": index} for index, page in enumerate(pages)]
        )

    def recording(self, requests):
        event_ids = sorted({request["event_id"] for request in requests} - {None})
        resource_by_url = {
            f"https://league.example/{name}?page=1&per_page=250": name
            for name in schemas.TABLES
        }
        resource_by_query = {
            "start=2023-09-01T00:00:00&end=2024-01-13T00:00:00&": "events"
        }
        for id_batch in (
            [event_id for event_id in event_ids if event_id < 250],
            [event_id for event_id in event_ids if event_id >= 250],
        ):
            query = "".join(f"id[]={event_id}&" for event_id in id_batch)
            resource_by_query |= {
                query: "events",
                f"{query.replace('id', 'event')}grade[]=High+School&": "teams",
            }
        resource_by_url |= {
            f"{SERVICE_URL}/{name}?{query}per_page=250&page=1": name
            for query, name in resource_by_query.items()
        }
        responses = []
        for first_url, resource in resource_by_url.items():
            urls = [
                first_url,
                *(
                    f"{first_url}&cursor={self.random.getrandbits(16)}"
                    for _ in range(self.random.randint(1, 4))
                ),
            ]
            for page_number, (url, next_url) in enumerate(
                zip(urls, [*urls[1:], self.pick([None] * 5 + urls[:1])]), 1
            ):
                for attempt in self.pick([[1, 2], [1, 2, 3], [1, 1, 3, 4], [2, 3, 4]]):
                    responses.append(
                        {"url": url, "attempt": attempt}
                        | self.response(resource, page_number, next_url)
                    )
        self.random.shuffle(responses)
        return [
            response | {"answer_id": index} for index, response in enumerate(responses)
        ]

    def response(self, resource, page_number, next_url):
        resource = resource if resource in schemas.RECORDS else "teams"
        records = [
            self.identified(resource, schemas.RECORDS[resource])
            for _ in range(self.random.randint(0, 12))
        ]
        extra_fields = [
            {},
            {},
            {"revision": self.pick([1, 2.0, 2.5, "3", [4], {"n": 5}, None, True])},
            {"ID": 1},
        ]
        data = [self.without_some_nulls(record) for record in records]
        page = {
            "meta": {
                "current_page": page_number,
                "next_page_url": next_url,
                "total": self.pick([7, None]),
            },
            "data": [
                None if self.chance(0.03) else record | self.pick(extra_fields)
                for record in data
            ],
        }
        body = json.dumps(
            page, indent=self.pick([None, 2]), ensure_ascii=self.chance(0.5)
        )
        bad_responses = [
            (None, None),
            (429, '{"message": "slow down"}'),
            (502, "<html>down</html>"),
            (500, body),
            (200, None),
            (200, body[:-1]),
            (200, body[: len(body) // 2]),
            (200, body + "}"),
            (200, body + body),
            (200, f"[{body}]"),
            (200, '{"data": {"id": 1}}'),
            (200, '{"data": null}'),
            (200, '{"data": "[]"}'),
            (200, '{"message": "later"}'),
        ]
        return dict(
            zip(
                ("status", "body"),
                self.pick(bad_responses) if self.chance(0.15) else (200, body),
            )
        )

    def without_some_nulls(self, record):
        return {
            key: value
            for key, value in record.items()
            if value is not None or self.chance(0.5)
        }

    def identified(self, resource, schema):
        return self.record(schema) | {
            "id": None if self.chance(0.05) else self.pick(IDS[resource])
        }

    def record(self, schema, parent=""):
        return {
            field.name: self.value(
                f"{parent}_id" if field.name == "id" else field.name, field.dataType
            )
            for field in schema
        }

    def value(self, name, data_type):
        if name not in NON_NULLABLE_FIELDS and self.chance(0.07):
            return None
        if name == "alliances" and self.chance(0.6):
            colors = self.random.sample(["red", "blue"], 2)
            return [
                self.record(data_type.elementType) | {"color": color}
                for color in colors
            ]
        if isinstance(data_type, ArrayType):
            return [
                self.value("element", data_type.elementType)
                for _ in range(self.pick([0, 1, 2, 2, 2, 2, 2, 3, 4]))
            ]
        if isinstance(data_type, StructType):
            return self.record(data_type, name)
        if data_type == schemas.TIME:
            return self.instant()
        if name in TIME_FIELDS:
            return self.time_text()
        if name.endswith("event_id"):
            return self.pick(IDS["events"][: self.pick([2, 12, 24])])
        if name.endswith(("team_id", "_0_id", "_1_id")):
            return self.pick(IDS["teams"][: self.pick([5, 30, 30])])
        choices_by_type = {
            schemas.LONG: range(5),
            schemas.DOUBLE: [43.0, 57.5, -0.25],
            schemas.FLAG: [True, True, False],
        }
        choices = next(
            (
                values
                for suffix, values in FIELD_CHOICES.items()
                if name.endswith(suffix)
            ),
            choices_by_type.get(data_type, TEXTS),
        )
        return self.pick(choices)

    def instant(self):
        days = self.pick([-400, -136, -90, -80, -30, -4, -3, -2, -1, 0, 2, 3, 40])
        offset = self.pick(
            [
                timedelta(0),
                timedelta(hours=12, minutes=4),
                timedelta(days=1, microseconds=-1),
            ]
        )
        return datetime(2024, 1, 15, tzinfo=timezone.utc) + timedelta(days) + offset

    def time_text(self):
        if self.chance(0.1):
            return self.pick(INVALID_TIMESTAMPS)
        tz = timezone(timedelta(minutes=self.pick([0, -300, 330])))
        return (
            self.instant()
            .astimezone(tz)
            .isoformat()
            .replace("+00:00", self.pick(["Z", "+00:00"]))
        )

    def repeated(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def chance(self, probability):
        return self.random.random() < probability
