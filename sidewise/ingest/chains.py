"""Resolve each request's pagination by following next-page links through the captured responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_repeat,
    array_size,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from sidewise.ingest.pages import parse_pages, page_error, allow_duplicate_json_keys
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import (
    dispatch_by_group_size,
    lookup_join,
    get_max_group_rows,
)
from sidewise.operators.versions import latest

_PAGE_KEY = ["request_id", "url"]

# Map lookups in Spark are linear scans, so cap the number of links per request collected into a map.
_MAX_LINKS_IN_MAP = 2_000


def resolve_pagination(
    requests: DataFrame, responses: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return one row per request and pagination step.

    Each step has ``page_no``, ``url``, ``response_id``, ``records``, ``outcome`` and ``fault``, and uses
    the request's latest response for its URL. The outcome is 'failed' if the response is missing or
    invalid, 'complete' if the page has no next link, 'looped' if it links to an already visited page,
    and 'more' otherwise. With ``max_pages``, cycles are followed too, and a step that still has a next
    link at the limit is 'truncated'.
    """
    if max_pages is not None and max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    with allow_duplicate_json_keys(responses):
        pages = materialize(_get_latest_responses(responses))
    # Model each request as a link from a null URL to its first page.
    links = (
        pages.filter(col("next_url").isNotNull())
        .select(*_PAGE_KEY, "next_url")
        .unionByName(
            requests.select(
                "request_id",
                lit(None).cast("string").alias("url"),
                col("url").alias("next_url"),
            )
        )
    )
    steps = dispatch_by_group_size(
        links,
        ["request_id"],
        partial(_follow_links_in_map, max_pages=max_pages),
        partial(_follow_links_by_doubling, max_pages=max_pages),
        limit=min(_MAX_LINKS_IN_MAP, get_max_group_rows(requests.sparkSession)),
    )
    outcome = (
        when(col("records").isNull(), "failed")
        .when(col("next_url").isNull(), "complete")
        .when(col("is_last"), "truncated" if max_pages else "looped")
        .otherwise("more")
    )
    error = when(col("response_id").isNull(), "no_response").otherwise(col("fault"))
    return steps.join(pages, _PAGE_KEY, "left").select(
        "request_id",
        "page_no",
        "url",
        "response_id",
        "records",
        outcome.alias("outcome"),
        error.alias("fault"),
    )


def get_unfinished_requests(steps: DataFrame) -> DataFrame:
    """Return the last step of every request that failed, looped or was truncated."""
    return steps.filter(~col("outcome").isin("more", "complete"))


def follow_links(
    start_pages: DataFrame, links: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return the ``page_no`` and ``url`` of every page reachable from each ``request_id``'s first ``url``.

    ``links`` maps ``url`` to ``next_url``, per request if it has a ``request_id`` column. This uses
    pointer doubling: given the first n steps and each page's n-hop target, two joins yield the same for
    2n, so the iteration count is logarithmic in chain length. Without ``max_pages``, no page is visited twice.
    """
    join_keys = [name for name in _PAGE_KEY if name in links.columns]
    steps = start_pages.selectExpr("request_id", "1L AS page_no", "url")
    jumps = links
    hops = 1
    while True:
        new_steps = steps.join(jumps, join_keys).selectExpr(
            "request_id", f"page_no + {hops} AS page_no", "next_url AS url"
        )
        all_steps = steps.unionByName(new_steps)
        if max_pages:
            all_steps = all_steps.filter(col("page_no") <= max_pages)
        else:
            all_steps = all_steps.groupBy(*_PAGE_KEY).agg(
                F.min("page_no").alias("page_no")
            )
        snapshot = Snapshot(all_steps, F.max("page_no").alias("longest"))
        hops = 2 * hops
        steps = snapshot.rows
        if (snapshot.totals["longest"] or 0) < hops:
            return steps
        first_jump = jumps.withColumnRenamed("url", "origin").withColumnRenamed(
            "next_url", "url"
        )
        jumps = materialize(
            first_jump.join(jumps, join_keys)
            .drop("url")
            .withColumnRenamed("origin", "url")
        )


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    """Summarize the latest response for each page. Bodies are parsed map-side and never shuffled."""
    summaries = parse_pages(responses).select(
        *_PAGE_KEY,
        "response_id",
        array_size("data").cast("long").alias("records"),
        when(col("data").isNotNull(), col("meta.next_page_url")).alias("next_url"),
        page_error().alias("fault"),
    )
    return latest(summaries, _PAGE_KEY, ["response_id"])


def _follow_links_in_map(links: DataFrame, max_pages: int | None) -> DataFrame:
    def append_next_url(path: Column, _: Column) -> Column:
        next_url = try_element_at("next_by_url", try_element_at(path, lit(-1)))
        return when(next_url.isNull(), path).otherwise(array_append(path, next_url))

    is_request = col("url").isNull()
    link_maps = links.groupBy("request_id").agg(
        collect_list(when(is_request, col("next_url"))).alias("first"),
        map_from_entries(
            collect_list(when(~is_request, struct("url", "next_url")))
        ).alias("next_by_url"),
    )
    # One hop per link is enough to visit every reachable page; further hops only repeat a cycle.
    link_count = size("next_by_url")
    max_hops = (
        when(link_count > 0, max_pages - 1).otherwise(0) if max_pages else link_count
    )
    path = aggregate(
        array_repeat(lit(0), max_hops),
        col("first").cast("array<string>"),
        append_next_url,
    )
    return (
        link_maps.filter(size("first") > 0)
        .select(
            "request_id", (path if max_pages else array_distinct(path)).alias("path")
        )
        .select("request_id", size("path").alias("pages"), posexplode("path"))
        .selectExpr(
            "request_id",
            "pos + 1L AS page_no",
            "col AS url",
            "pos + 1 = pages AS is_last",
        )
    )


def _follow_links_by_doubling(links: DataFrame, max_pages: int | None) -> DataFrame:
    start_pages = links.filter(col("url").isNull()).selectExpr(
        "request_id", "next_url AS url"
    )
    steps = follow_links(start_pages, links.filter(col("url").isNotNull()), max_pages)
    page_counts = steps.groupBy("request_id").agg(F.max("page_no").alias("pages"))
    steps_with_counts = lookup_join(steps, page_counts, ["request_id"])
    return steps_with_counts.selectExpr(
        "request_id", "page_no", "url", "page_no = pages AS is_last"
    )
