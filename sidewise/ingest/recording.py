"""Replay recorded API responses so that a fetch can be rerun offline.

Pagination is resolved for all requests at once using joins, with the same rules as the live fetcher.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    sequence,
    timestamp_micros,
    when,
)

from sidewise.ingest.chains import follow_links
from sidewise.ingest.pages import parse_pages, allow_duplicate_json_keys
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import materialize
from sidewise.operators.versions import latest
from sidewise.sources.service import MAX_CONCURRENCY, RETRYABLE_STATUSES, FetchPolicy


@dataclass(frozen=True)
class RecordedService:
    """A service that replays recorded responses.

    ``answers`` holds the ``status`` and ``body`` for each ``url`` and ``attempt``; a missing row is a timeout.
    Duplicate attempts resolve to the highest ``answer_id``. Replay is not rate limited, so it uses large
    request batches, needs no delays, and always paginates from the first page to the last in one pass.
    """

    answers: DataFrame
    policy: FetchPolicy = FetchPolicy(pause_seconds=0, wave_requests=10_000_000)
    walks_in_legs = False

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        with allow_duplicate_json_keys(self.answers):
            attempts_df = materialize(self._tries())
        final_attempt_aggs = F.min("attempt").alias("last"), min_by(
            "link", "attempt"
        ).alias("next_url")
        final_attempts_df = materialize(
            attempts_df.filter("is_final").groupBy("url").agg(*final_attempt_aggs)
        )

        attempt_numbers = sequence(lit(1), coalesce("last", lit(self.policy.attempts)))
        calls_df = materialize(
            follow_links(
                requests_df, final_attempts_df.select("url", "next_url").dropna()
            )
            .join(final_attempts_df, "url", "left")
            .select(
                "request_id",
                "page_no",
                "url",
                explode(attempt_numbers).alias("attempt"),
            )
            .join(
                attempts_df.select("url", "attempt", "answer_id"),
                ["url", "attempt"],
                "left",
            )
            .join(requests_df.select("request_id", "resource"), "request_id")
        )
        # Derive response IDs from the current time, as the live fetcher does, so later fetches get higher IDs.
        now_micros = time.time_ns() // 1_000
        return (
            add_running_columns(
                calls_df, [], ["request_id", "page_no", "attempt"], "call"
            )
            .join(
                self.answers.select("answer_id", "status", "body"), "answer_id", "left"
            )
            .withColumns(
                {
                    "response_id": now_micros * MAX_CONCURRENCY + col("call"),
                    "fetched_at": timestamp_micros(lit(now_micros)),
                }
            )
        )

    def _tries(self) -> DataFrame:
        """Return each attempt's next-page link and whether it stops retries. Bodies are parsed before any shuffle."""
        is_valid = col("data").isNotNull()
        attempts_df = parse_pages(
            self.answers.filter(col("attempt").between(1, self.policy.attempts))
        ).select(
            "url",
            "attempt",
            "answer_id",
            (is_valid | ~col("status").isin(*RETRYABLE_STATUSES)).alias("is_final"),
            when(is_valid, col("meta.next_page_url")).alias("link"),
        )
        return latest(attempts_df, ["url", "attempt"], ["answer_id"])
