"""Fetch records from the service's paginated listing and lookup endpoints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    format_string,
    lit,
    struct,
    transform,
    xxhash64,
)

from sidewise.defaults import GRADES, IDS_PER_REQUEST, PAGE_SIZE
from sidewise.ingest.batches import PAGE_PROVENANCE_COLUMNS, Batch, page_provenance
from sidewise.ingest.chains import get_unfinished_requests
from sidewise.ingest.loading import fetch_pending
from sidewise.ingest.pages import (
    decode_elements,
    explode_page_elements,
    allow_duplicate_json_keys,
)
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import Ids, create_id_df
from sidewise.operators.versions import latest
from sidewise.sources.landing import read_landed_responses
from sidewise.sources.service import Service


class UpstreamError(RuntimeError):
    """Raised when a request fails or its pagination links form a cycle."""


@dataclass(frozen=True)
class Listing:
    """Pagination ``steps`` for a set of requests (see ``resolve_pagination``), and ``records`` from the completed ones."""

    resource: str
    steps: DataFrame
    records: DataFrame

    def batch(self) -> Batch:
        """Deduplicate by id, preferring the request for the highest ids, then the last page, then the last position."""
        has_id = col("id").isNotNull()
        latest_records = latest(
            self.records.filter(has_id), ["id"], ["_subject", "_page_no", "_position"]
        )
        return Batch(
            self.resource,
            PAGE_PROVENANCE_COLUMNS,
            latest_records,
            self.records.filter(~has_id).drop("_subject", "_page_no"),
        )

    def whole(self) -> Batch:
        """Like ``batch``, but raise ``UpstreamError`` if any request is incomplete."""
        if unfinished := get_unfinished_requests(self.steps).first():
            raise UpstreamError(
                f"{unfinished.url} {unfinished.outcome} ({unfinished.fault or 'links back'})"
            )
        return self.batch()

    def mentions(self) -> DataFrame:
        """Count the completed requests that returned each ``id``, as ``listings``."""
        return self.records.groupBy("id").agg(
            count_distinct("_subject").alias("listings")
        )


@dataclass(frozen=True)
class ServiceUpstream:
    """Upstream backed by the service at ``base_url``, with all filtering done server-side.

    Responses are cached in the ``landing`` directory and never refetched. Use a new directory for each
    refresh, and reuse the same one to resume after an ``UpstreamError``.
    """

    spark: SparkSession
    base_url: str
    service: Service
    landing: str
    page_size: int = PAGE_SIZE

    def events(self, region: str, since: datetime) -> Batch:
        return self._once(
            "events", urlencode({"region": region, "start": since.isoformat()})
        ).whole()

    def teams(self, events: DataFrame, grades: Sequence[str]) -> Batch:
        return self.teams_at(events, grades).whole()

    def results(
        self, resource: str, events: DataFrame, divisions: Sequence[int]
    ) -> Batch:
        path = format_string(
            f"events/%d/divisions/%d/{resource}?", "event_id", "division_id"
        )
        request_params = events.withColumn("division_id", explode(lit(list(divisions))))
        return self._fetch(
            resource,
            request_params.withColumn("_subject", struct("event_id", "division_id")),
            path,
        ).whole()

    def teams_at(self, events: Ids, grades: Sequence[str] = GRADES) -> Listing:
        """Fetch teams in the given grades that attend the events, with one request per event id range."""
        filters = "".join(
            f"{urlencode({'grade[]': grade}, safe='[]')}&" for grade in grades
        )
        return self._in_groups("teams", "event[]", events, filters)

    def events_by_ids(self, ids: Ids) -> Listing:
        """Fetch events by id, with one request per id range."""
        return self._in_groups("events", "id[]", ids)

    def events_between(self, start: datetime, end: datetime) -> Listing:
        """Fetch events within a time range. The service expects the bounds in UTC with no zone offset."""
        start, end = (
            bound.astimezone(timezone.utc) if bound.tzinfo else bound
            for bound in (start, end)
        )
        return self._once(
            "events", f"start={start:%Y-%m-%dT%H:%M:%S}&end={end:%Y-%m-%dT%H:%M:%S}"
        )

    def _once(self, resource: str, filters: str) -> Listing:
        request_params = self.spark.sql(
            "SELECT CAST(NULL AS BIGINT) AS event_id, 0 AS _subject"
        )
        return self._fetch(resource, request_params, lit(f"{resource}?{filters}&"))

    def _in_groups(
        self, resource: str, id_param: str, ids: Ids, filters: str = ""
    ) -> Listing:
        group_key = expr(f"id DIV {IDS_PER_REQUEST}").alias("_subject")
        groups = create_id_df(self.spark, ids).dropna().groupBy(group_key)
        groups = groups.agg(
            F.min("id").alias("event_id"), array_sort(collect_set("id")).alias("ids")
        )
        id_filters = array_join(
            transform("ids", lambda x: format_string(f"{id_param}=%d&", x)), ""
        )
        return self._fetch(
            resource,
            materialize(groups),
            concat(lit(f"{resource}?"), id_filters, lit(filters)),
        )

    def _fetch(
        self, resource: str, request_params: DataFrame, path_and_filters: Column
    ) -> Listing:
        landing_path = f"{self.landing}/{resource}"
        url = concat(
            lit(f"{self.base_url}/"),
            path_and_filters,
            lit(f"per_page={self.page_size}&page=1"),
        )
        requests = request_params.withColumns(
            {"request_id": xxhash64(url), "resource": lit(resource), "url": url}
        )
        steps = materialize(
            fetch_pending(requests, landing_path, self.service, self.page_size)
        )

        completed = requests.join(
            steps.filter(col("outcome") == "complete"), "request_id", "left_semi"
        )
        pages = steps.join(completed, "request_id").select(
            "response_id", "_subject", col("page_no").alias("_page_no")
        )
        responses = read_landed_responses(self.spark, landing_path).join(
            pages, "response_id"
        )
        with allow_duplicate_json_keys(responses):
            records = decode_elements(
                explode_page_elements(responses),
                resource,
                ["_subject", "_page_no", *page_provenance()],
            )
            return Listing(resource, steps, materialize(records))
