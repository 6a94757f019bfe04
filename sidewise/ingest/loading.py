"""Fetch requests and load the captured responses into the store."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)

from sidewise import files, schemas
from sidewise.defaults import PAGE_SIZE
from sidewise.ingest.batches import PAGE_PROVENANCE_COLUMNS, page_provenance
from sidewise.ingest.chains import get_unfinished_requests, resolve_pagination
from sidewise.ingest.colors import STANDARD_SHAPE, MatchLayout
from sidewise.ingest.flatten import FLATTENERS, field_path
from sidewise.ingest.pages import (
    BAD_RECORDS,
    BAD_RESPONSES,
    decode_record,
    quarantine_rejects,
    allow_duplicate_json_keys,
    explode_responses,
)
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import Snapshot, materialize, scratch_scope
from sidewise.operators.selection import filter_by_ids
from sidewise.sources.buckets import Bucketing
from sidewise.sources.in_place import write_partitioned_unsorted
from sidewise.sources.landing import write_responses, read_landed_responses
from sidewise.sources.service import RETRYABLE_STATUSES, PATH, Service
from sidewise.sources.store import Store

log = logging.getLogger(__name__)

# Exploded rows are partitioned by target: a table name, the quarantine, or null if they are discarded.
_TARGET, _QUARANTINE = "_target", "quarantine"


def fetch_pending(
    requests: DataFrame,
    landing: str,
    service: Service,
    page_size: int = PAGE_SIZE,
    retry: bool = True,
) -> DataFrame:
    """Fetch the requests that are not yet fully paginated in the landing folder, and write the responses there.

    ``page_size`` overrides any page size in the request URLs. Requests are sent in waves (batches), each
    written before the next begins, so the folder acts as a checkpoint: after an interruption, the same
    call resumes with the wave that was in progress. Requests that failed or hit a pagination loop are
    also retried, unless ``retry`` is false.

    A request resumes at the page where it stopped, so a long listing is not fetched twice. After a loop
    or a non-retryable status it restarts from the first page, since its links may have expired.

    Returns the resulting pagination steps of all requests (see ``resolve_pagination``).
    """
    spark = requests.sparkSession
    paged_requests = requests.withColumn("url", with_page_size(col("url"), page_size))
    pending = paged_requests
    if files.exists(spark, landing):
        pending = _get_pending_requests(
            paged_requests,
            materialize(
                resolve_pagination(
                    paged_requests, read_landed_responses(spark, landing)
                )
            ),
            retry,
        )
        pending = pending if service.walks_in_legs else pending.drop(PATH)
    for wave_number, wave in enumerate(
        _split_into_waves(pending, service.policy.wave_requests), 1
    ):
        if wave_number > 1:
            sleep(service.policy.pause_seconds)
        with scratch_scope():
            _fetch_and_land_wave(wave, landing, service)
        log.info("Wave %d of requests has landed in %s", wave_number, landing)
    return resolve_pagination(paged_requests, read_landed_responses(spark, landing))


def _get_pending_requests(
    requests: DataFrame, steps: DataFrame, retry: bool
) -> DataFrame:
    """Return the unfinished requests to fetch, with the URL history in ``PATH`` for those that can be resumed."""
    unfinished = get_unfinished_requests(steps)
    error = col("fault")
    pending = unfinished if retry else unfinished.filter(col("response_id").isNull())
    is_non_retryable = error.startswith("status_") & ~error.isin(
        [f"status_{status}" for status in RETRYABLE_STATUSES]
    )
    resumable_ids = pending.filter(
        (col("outcome") == "failed") & ~is_non_retryable
    ).select("request_id")
    path = sort_array(collect_list(struct("page_no", "url")))["url"].alias(PATH)
    paths = (
        filter_by_ids(steps, "request_id", resumable_ids)
        .groupBy("request_id")
        .agg(path)
    )
    return filter_by_ids(requests, "request_id", pending.select("request_id")).join(
        paths, "request_id", "left"
    )


def _fetch_and_land_wave(wave: DataFrame, landing: str, service: Service) -> None:
    """Fetch all pages for a wave of requests, writing each chunk of responses before requesting the next."""
    if not service.walks_in_legs:
        write_responses(service.fetch(wave), landing)
        return
    active_requests = wave
    while True:
        responses = Snapshot(
            service.fetch(active_requests), count(PATH).alias("under_way")
        )
        write_responses(responses.rows, landing)
        if not responses.totals["under_way"]:
            return
        active_requests = wave.drop(PATH).join(
            responses.rows.select("request_id", PATH).dropna(), "request_id"
        )
        sleep(service.policy.pause_seconds)


def _split_into_waves(requests: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield the requests in batches of up to ``size``: listings first, then ordered by event."""
    pending = Snapshot(requests, count("*").alias("requests"))
    if pending.totals["requests"] > size:
        numbered = materialize(
            add_running_columns(pending.rows, [], ["event_id", "request_id"], "_place")
        )
        for offset in range(0, pending.totals["requests"], size):
            yield numbered.filter(
                col("_place").between(offset + 1, offset + size)
            ).drop("_place")
    elif pending.totals["requests"]:
        yield pending.rows


def with_page_size(url: Column, page_size: int) -> Column:
    """Set a URL's ``per_page`` query parameter, replacing it in place or appending it if absent."""
    pattern = r"(?<=[?&])per_page=[^&]*"
    param = f"per_page={page_size}"
    appended = concat(url, when(url.contains("?"), "&").otherwise("?"), lit(param))
    return when(url.rlike(pattern), regexp_replace(url, pattern, param)).otherwise(
        appended
    )


def load_pages(
    store: Store,
    requests: DataFrame,
    responses: DataFrame,
    max_pages: int | None = None,
    shape: MatchLayout = STANDARD_SHAPE,
) -> None:
    """Upsert the records of every request that did not fail into its resource's table.

    A failed request loads nothing, because a partially loaded event would look complete. Failed, looped
    and truncated requests are recorded with the reason in the ``requests`` quarantine table.
    """
    steps = materialize(resolve_pagination(requests, responses, max_pages))
    failed_ids = steps.filter(col("outcome") == "failed").select("request_id")
    valid_requests = requests.select("request_id", "resource").join(
        failed_ids, "request_id", "left_anti"
    )
    visited_pages = (
        steps.join(valid_requests, "request_id")
        .select("response_id", "resource")
        .distinct()
    )
    accepted = responses.drop("resource").join(visited_pages, "response_id")
    run_concurrently(
        store.spark,
        lambda: merge_responses(store, accepted, shape),
        lambda: quarantine_unfinished_requests(store, steps),
    )


def quarantine_unfinished_requests(store: Store, steps: DataFrame) -> None:
    """Update the ``requests`` quarantine table with the latest outcomes of these requests."""
    table = store.quarantine("requests")
    change = table.prepare_merge(
        get_unfinished_requests(steps), ["request_id"], stale=steps
    ).commit()
    if change.batch_rows:
        log.warning(
            "%d requests did not complete; the reasons are in %s",
            change.batch_rows,
            table.path,
        )


def merge_responses(
    store: Store, responses: DataFrame, shape: MatchLayout = STANDARD_SHAPE
) -> None:
    """Upsert records from valid pages into the four tables; quarantine invalid responses and records without an id.

    Each stored row tracks its source page and is overwritten only by a later one, so merging is idempotent
    and order-independent. Each body is parsed once, and each table reads only its own partition. Existing
    tables with no incoming records are skipped, as are existing quarantine tables if nothing is rejected.

    An inferred ``shape`` is derived from all versions of a match, including superseded ones, so the
    table ends up with the same columns regardless of how the responses are batched.
    """
    has_id = col("record_id").isNotNull()
    decoded = {
        name: when(col("resource") == name, decode_record(name))
        for name in schemas.TABLES
    }
    states = {name: store.table(name).state() for name in schemas.TABLES}
    bucket_ids = (
        _collect_bucket_ids(name, state.bucketing).alias(name)
        for name, state in states.items()
    )
    is_reject = col("fault").isNotNull() | col("position").isNotNull() & ~has_id
    target = when(is_reject, _QUARANTINE).when(
        has_id & col("resource").isin(*schemas.TABLES), col("resource")
    )
    reject_count = count_if(is_reject).alias("rejects")
    min_response_id = when(
        count("response_id") == count("*"), F.min("response_id")
    ).alias("oldest")
    row_counts = (
        count_if(col(_TARGET) == name).alias(f"{name}_count") for name in schemas.TABLES
    )
    metrics = (*bucket_ids, *row_counts, reject_count, min_response_id)
    with allow_duplicate_json_keys(responses):
        rows = explode_responses(responses).withColumns(
            {**decoded, "record": when(~has_id, to_json("record"))}
        )
        staged = Snapshot(
            rows.withColumn(_TARGET, target),
            *metrics,
            write=_write_partitioned_by_target,
        )

    def upsert_resource(resource: str) -> None:
        if staged.totals[resource] or not states[resource].generation:
            records = staged.rows.filter(col(_TARGET) == resource).select(
                *page_provenance(), f"{resource}.*"
            )
            options = shape.settled(records) if resource == "matches" else {}
            flattened = FLATTENERS[resource](
                records, PAGE_PROVENANCE_COLUMNS, **options
            )
            row_count = staged.totals[f"{resource}_count"]
            store.table(resource).prepare_newest(
                flattened,
                ["id"],
                PAGE_PROVENANCE_COLUMNS,
                staged.totals[resource],
                staged.totals["oldest"],
                row_count,
            ).commit()

    def write_quarantine() -> None:
        quarantine_tables = map(store.quarantine, (BAD_RESPONSES, BAD_RECORDS))
        if staged.totals["rejects"] or not all(
            table.exists() for table in quarantine_tables
        ):
            quarantine_rejects(staged.rows.filter(col(_TARGET) == _QUARANTINE), store)

    upserts = (partial(upsert_resource, resource) for resource in schemas.TABLES)
    run_concurrently(store.spark, *upserts, write_quarantine)


def _write_partitioned_by_target(rows: DataFrame, folder: str) -> None:
    write_partitioned_unsorted(rows, _TARGET, folder)


def _collect_bucket_ids(resource: str, bucketing: Bucketing) -> Column:
    """Build an aggregate that collects the target bucket ids of a resource's decoded records."""
    has_bucket_column = bucketing.column in schemas.TABLES[resource].names
    key_expr = (
        f"{resource}.{field_path(schemas.RECORDS[resource], bucketing.column)}"
        if has_bucket_column
        else "NULL"
    )
    is_resource_record = expr(f"resource = '{resource}' AND record_id IS NOT NULL")
    return collect_set(when(is_resource_record, bucketing.of_value(key_expr)))
