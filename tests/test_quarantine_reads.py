"""Quarantining records with a null id must scan the feed only once."""

import pytest

from sidewise.ingest.batches import Batch
from sidewise.operators.scratch import materialize
from tests.support import make_df, collect_sorted_rows, count_rows_read

FEED_SCHEMA = "seq long, id long, note string"
KNOWN_ROWS = [(1, None, "first"), (5_000_000, None, None)]


def batch(spark, rows):
    return Batch.of_feed(
        "matches", materialize(make_df(spark, FEED_SCHEMA, rows).coalesce(1))
    )


@pytest.fixture
def quarantine(spark, store):
    batch(spark, KNOWN_ROWS).set_aside(store)
    table = store.quarantine("matches_without_id")
    assert len(table.state().homes) == 2
    return table


def test_multi_bucket_quarantine_scans_feed_once(spark, store, quarantine):
    feed_batch = batch(spark, [(seq, seq % 100 or None, "note") for seq in range(600)])
    assert count_rows_read(spark, lambda: feed_batch.set_aside(store)) < 1.5 * 600
    assert quarantine.read().count() == 8


def test_quarantine_deduplicates_records_and_ignores_valid_ones(
    spark, store, quarantine
):
    new_rows = [(2, None, "twice"), (2, None, "other"), (None, None, "unnumbered")]
    for rows in (
        [*KNOWN_ROWS, *new_rows, *new_rows, (3, 7, "sound")],
        [(4, 7, "sound")],
        [],
    ):
        batch(spark, rows).set_aside(store)
        assert collect_sorted_rows(
            quarantine.read(provenance=True)
        ) == collect_sorted_rows(make_df(spark, FEED_SCHEMA, KNOWN_ROWS + new_rows))
