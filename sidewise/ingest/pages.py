"""Parse responses, validate their pages and extract their records.

A page is valid if it has status 200 and its entire body is valid JSON with a ``data`` array.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode_outer,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from sidewise import schemas
from sidewise.defaults import DIVISIONS
from sidewise.functions.json_values import strict_cast, variant_to_long
from sidewise.ingest.flatten import FLATTENERS
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import Ids, filter_by_ids
from sidewise.operators.versions import deduplicate_by_key
from sidewise.session import ALLOW_DUPLICATE_JSON_KEYS, borrowed_setting
from sidewise.sources.store import Store

PAGE_META_SCHEMA = schemas.struct(
    current_page=schemas.LONG, total=schemas.LONG, next_page_url=schemas.TEXT
)

# Quarantine table names for invalid responses and for elements without an id.
BAD_RESPONSES = "responses"
BAD_RECORDS = "page_records"


def allow_duplicate_json_keys(responses: DataFrame) -> AbstractContextManager:
    """Return a context manager that temporarily allows duplicate JSON keys in the session.

    JSON permits duplicate keys, but Spark accepts them only with a config setting. Parse pages and
    materialize the results inside this context.
    """
    return borrowed_setting(responses.sparkSession, ALLOW_DUPLICATE_JSON_KEYS, "true")


def opens_pages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run inside ``allow_duplicate_json_keys``.

    The result stays lazy if the session already has that setting enabled, and is materialized otherwise.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with allow_duplicate_json_keys(df) as original_setting:
            result = job(df, *args, **kwargs)
            return result if original_setting == "true" else materialize(result)

    return wrapper


def parse_pages(responses: DataFrame) -> DataFrame:
    """Add each response's ``meta`` and its undecoded records as ``data``; both are null for invalid pages.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect that, the body
    is parsed as the first element of an array and accepted only if the second element is a sentinel: its
    own hash, which it cannot contain. For duplicate keys, see ``allow_duplicate_json_keys``.
    """
    sentinel = xxhash64("body").cast("string")
    wrapped = try_parse_json(concat(lit("["), "body", lit(","), sentinel, lit("]")))
    is_valid_json = try_variant_get("_parsed", "$[1]", "string") == sentinel
    return (
        responses.withColumn("_parsed", when(col("status") == 200, wrapped))
        .withColumns(
            {
                "meta": when(
                    is_valid_json,
                    try_variant_get(
                        "_parsed", "$[0].meta", PAGE_META_SCHEMA.simpleString()
                    ),
                ),
                "data": when(
                    is_valid_json,
                    try_variant_get("_parsed", "$[0].data", "array<variant>"),
                ),
            }
        )
        .drop("_parsed")
    )


def page_error() -> Column:
    """Return the error code for a parsed page, or null if the page is valid."""
    status = col("status")
    return (
        when(status.isNull(), "timeout")
        .when(status != 200, concat(lit("status_"), status.cast("string")))
        .when(col("data").isNull(), "bad_body")
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per element of each valid page, and one with a null ``position`` per empty or invalid page.

    Adds ``meta``, ``fault``, ``position``, the undecoded ``record`` and its ``record_id``, which is null
    unless the id is an integer. Only invalid responses keep their body.
    """
    validated = parse_pages(responses).withColumns(
        {"fault": page_error(), "body": when(col("data").isNull(), col("body"))}
    )
    return (
        validated.select("*", posexplode_outer("data").alias("position", "record"))
        .withColumn("position", col("position").cast("long"))
        .withColumn(
            "record_id", variant_to_long(try_variant_get("record", "$.id", "variant"))
        )
        .drop("data")
    )


def explode_page_elements(responses: DataFrame) -> DataFrame:
    """Like ``explode_responses``, but return only the rows for page elements."""
    return (
        explode_responses(responses)
        .filter(col("position").isNotNull())
        .drop("body", "fault")
    )


def quarantine_bad_responses(
    exploded: DataFrame, store: Store, prefix: str = ""
) -> None:
    """Quarantine each invalid response in full, along with its ``fault``."""
    bad_responses = exploded.filter(col("fault").isNotNull()).select(
        *schemas.RESPONSES.names, "fault"
    )
    store.set_aside(prefix + BAD_RESPONSES, bad_responses.distinct(), ["response_id"])


def quarantine_rejects(exploded: DataFrame, store: Store, prefix: str = "") -> None:
    """Quarantine invalid responses and elements without an id, whose ``record`` must be a JSON string.

    Concurrent loads use ``prefix`` to keep their quarantine tables separate.
    """
    key_columns = ["response_id", "position"]
    bad_records = exploded.filter("position IS NOT NULL AND record_id IS NULL").select(
        *key_columns, "resource", "record"
    )
    run_concurrently(
        store.spark,
        lambda: quarantine_bad_responses(exploded, store, prefix),
        lambda: store.set_aside(
            prefix + BAD_RECORDS, bad_records.distinct(), key_columns
        ),
    )


def decode_record(resource: str) -> Column:
    """Decode an element's ``record`` to a struct with the resource's declared schema, ignoring other keys.

    A value of the wrong type, like a fraction or ``true`` for a score, becomes null without affecting other fields.
    """
    return strict_cast("record", schemas.RECORDS[resource])


def decode_elements(
    elements: DataFrame, resource: str, carry: Sequence[Column | str]
) -> DataFrame:
    """Select the ``carry`` pass-through columns and the declared fields of each element's record."""
    return elements.withColumn("record", decode_record(resource)).select(
        *carry, "record.*"
    )


def build_record_index(responses: DataFrame, store: Store) -> DataFrame:
    """Return the record id at each position of each valid page, deduplicating repeated responses.

    Invalid responses are written to the store's quarantine.
    """
    with allow_duplicate_json_keys(responses):
        exploded = materialize(explode_responses(responses).drop("record"))
    quarantine_bad_responses(exploded, store)
    columns = (
        "response_id",
        "position",
        "request_id",
        "resource",
        "meta.current_page",
        "meta.total",
        "record_id",
    )
    return exploded.filter(col("position").isNotNull()).select(*columns).distinct()


@opens_pages
def read_division_pages(
    requests: DataFrame,
    responses: DataFrame,
    resource: str,
    events: Ids | None = None,
    divisions: Sequence[int] = DIVISIONS,
) -> DataFrame:
    """Return the union of flattened matches or rankings from all pages fetched for the given events and divisions.

    If a request has several responses for one URL, the latest is used. Pagination links are not validated.
    """
    division_requests = requests.filter(
        (col("resource") == resource) & col("division_id").isin(*divisions)
    )
    request_ids = filter_by_ids(division_requests, "event_id", events).select(
        "request_id"
    )
    latest_per_url = responses.groupBy("request_id", "url").agg(
        F.max("response_id").alias("response_id")
    )
    # Select responses using only the key columns, so that each body is shuffled at most once.
    response_ids = latest_per_url.join(request_ids, "request_id").select("response_id")
    elements = explode_page_elements(
        deduplicate_by_key(responses, "response_id").join(response_ids, "response_id")
    )
    key_columns = ["response_id", "position"]
    return FLATTENERS[resource](
        decode_elements(elements, resource, key_columns), key_columns
    )
