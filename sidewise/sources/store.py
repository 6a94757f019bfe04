"""Copy-on-write keyed tables on partitioned Parquet, which has no MERGE and cannot be overwritten while being read.

Each table is partitioned into buckets by event id range, or by key range if it has no event id.
A merge uses partition pruning to read only the affected buckets and rewrites them to a staging
directory. A single rename then commits that directory as the next generation::

    matches/_generation=1/_bucket=0/   _bucket=1/   _bucket=2/
    matches/_generation=2/             _bucket=1/

Each bucket is read from the latest generation that contains it, so a failed write leaves the table
unchanged and existing readers keep their snapshot. Each table supports only one writer at a time.

Columns whose names start with an underscore hold provenance metadata. They are stored like any
other column but returned only on request.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from sidewise import files
from sidewise.operators.concurrency import map_concurrently
from sidewise.operators.fields import (
    union_batches,
    upcast_columns,
    conform_to_schema,
    widen,
)
from sidewise.operators.scratch import Snapshot, materialize, create_scratch_folder
from sidewise.operators.selection import Ids, filter_by_ids, create_id_df, anti_join
from sidewise.operators.skew import Transform, get_max_group_rows
from sidewise.operators.versions import latest, filter_newer_records
from sidewise.sources.buckets import BUCKET, Bucketing
from sidewise.sources.in_place import (
    is_clustered_by_bucket,
    split_without_shuffle,
    write_partitioned_unsorted,
)

GENERATION = "_generation"
METADATA_FILE = "_table.json"

# Observations cannot group by. This sketch is exact for thousands of buckets, and its counts only affect planning.
_BUCKET_SIZES_EXPR = f"approx_top_k({BUCKET}, 10000) AS _sizes"


class MissingTableError(LookupError):
    """Raised when a job requires a table that has never been written."""


@dataclass(frozen=True)
class TableState:
    """Table metadata as of one ``generation``, which is 0 if the table has never been written.

    ``notes`` is custom metadata committed together with the data. ``homes`` maps each bucket to the generation
    that contains it, and ``sizes`` maps it to its row count, if the writer recorded one.
    """

    generation: int = 0
    schema: StructType = field(default_factory=StructType)
    bucketing: Bucketing = Bucketing()
    notes: dict[str, Any] = field(default_factory=dict)
    homes: dict[int, int] = field(default_factory=dict)
    sizes: dict[int, int] = field(default_factory=dict)

    def size_of(self, buckets: Collection[int]) -> int | None:
        """Return the total row count of the given buckets, or None if any count was not recorded."""
        sizes = [self.sizes.get(bucket) for bucket in buckets if bucket in self.homes]
        return None if None in sizes else sum(sizes)

    def near(self, lookup_df: DataFrame) -> Column:
        """Build a pushdown filter that keeps at least the rows matching ``lookup_df`` on its columns."""
        return self.bucketing.near(lookup_df, len(self.homes))


@dataclass(frozen=True)
class StagedWrite:
    """A write whose ``buckets`` are in a staging directory and are not visible to readers until ``commit``."""

    table: Table
    old: TableState
    new: TableState
    draft: files.TempDirectory
    keys: Sequence[str] = ()
    buckets: Sequence[int] = ()
    totals: Mapping[str, Any] = field(default_factory=dict)
    brought: Callable[[], DataFrame] | None = None
    marked: DataFrame | None = None
    tally: DataFrame | None = None

    @property
    def before(self) -> DataFrame:
        """The table before this write, read with the new schema."""
        return self._before().drop(BUCKET)

    @property
    def after(self) -> DataFrame:
        """The table after this write. Committing moves the staged files, so access this again after a commit."""
        return self._after().drop(BUCKET)

    def after_near(self, lookup_df: DataFrame) -> DataFrame:
        """Like ``Table.read_near``, but with this write applied."""
        return self._after().filter(self.new.near(lookup_df)).drop(BUCKET)

    @property
    def batch(self) -> DataFrame:
        """The incoming rows of this write, conformed to the table schema."""
        return self._brought if self.brought else self.after

    @property
    def batch_rows(self) -> int:
        return self.totals["rows"] if "rows" in self.totals else self.batch.count()

    @property
    def replaced(self) -> DataFrame:
        """The existing rows whose key is in the batch. Reuses ``marked`` if the merge already identified them."""
        if self.marked is not None:
            return self.marked
        affected_df = (
            self._before().filter(col(BUCKET).isin(*self.buckets)).drop(BUCKET)
        )
        return affected_df.join(self.batch, list(self.keys), "left_semi")

    def count_replaced(self, *group_by: str) -> DataFrame:
        """Return partial counts of replaced rows by ``group_by``, in a ``rows`` column that the caller must sum.

        Avoids a table scan if the merge already computed a ``tally`` by the same columns.
        """
        if self.tally is not None and self.tally.columns == [*group_by, "rows"]:
            return self.tally
        return self.replaced.select(*group_by, lit(1).alias("rows"))

    def commit(self, **notes: Any) -> StagedWrite:
        self.table.publish(
            replace(self, new=replace(self.new, notes={**self.new.notes, **notes}))
        )
        return self

    @cached_property
    def _brought(self) -> DataFrame:
        return conform_to_schema(self.brought(), self.new.schema)

    def _before(self) -> DataFrame:
        return self.table.scan(replace(self.old, schema=self.new.schema))

    def _after(self) -> DataFrame:
        staged_df = _read_buckets(
            self.table.spark, self.new.schema, self.draft.path, [self.draft.path]
        )
        return (
            self._before()
            .filter(~col(BUCKET).isin(*self.buckets))
            .unionByName(staged_df)
        )


@dataclass(frozen=True)
class Table:
    """A table stored in the directory ``path``."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._last_generation() > 0

    def state(self) -> TableState:
        """Load the current table state. Only generations still in use are opened, however long the history is."""
        generation = self._last_generation()
        if not generation:
            return TableState()
        metadata = json.loads(
            files.read_text(self.spark, f"{self._folder(generation)}/{METADATA_FILE}")
        )
        schema = StructType.fromJson(metadata["schema"])
        bucketing = Bucketing(**metadata["bucketing"])
        buckets_by_gen = self._folders(metadata.get("generations"))
        gen_by_bucket = {
            bucket: gen
            for gen in sorted(buckets_by_gen)
            for bucket in buckets_by_gen[gen]
        }
        return TableState(
            generation,
            schema,
            bucketing,
            metadata["notes"],
            gen_by_bucket,
            dict(metadata.get("sizes", ())),
        )

    def scan(self, state: TableState) -> DataFrame:
        """Read the table as of ``state``, including the provenance and partition columns."""
        paths = [
            f"{self._folder(generation)}/{BUCKET}={bucket}"
            for bucket, generation in state.homes.items()
        ]
        return _read_buckets(self.spark, state.schema, self.path, paths)

    def read(
        self, provenance: bool = False, events: Ids | None = None
    ) -> DataFrame | None:
        """Read the current rows, or return None if the table does not exist.

        If ``events`` is given and the table has an ``event_id``, filter to those events and prune other buckets.
        """
        state = self.state()
        if not state.generation:
            return None
        df = self.scan(state)
        if events is not None and "event_id" in state.schema.names:
            pushdown_filter = state.near(
                create_id_df(self.spark, events).toDF("event_id")
            )
            df = filter_by_ids(df.filter(pushdown_filter), "event_id", events)
        hidden_columns = (
            []
            if provenance
            else [name for name in state.schema.names if name.startswith("_")]
        )
        return df.drop(BUCKET, *hidden_columns)

    def read_near(self, lookup_df: DataFrame) -> DataFrame | None:
        """Read a superset of the rows matching ``lookup_df`` on its columns, including provenance columns."""
        state = self.state()
        return (
            self.scan(state).filter(state.near(lookup_df)).drop(BUCKET)
            if state.generation
            else None
        )

    def overwrite(self, df: DataFrame) -> StagedWrite:
        """Replace the table's contents with ``df``."""
        return self.prepare_overwrite(df).commit()

    def prepare_overwrite(
        self, df: DataFrame, keys: Sequence[str] = ("id",), *metrics: Column
    ) -> StagedWrite:
        """Stage an overwrite without committing it. The aggregates in ``metrics`` are observed during the write.

        ``keys`` are the keys for later merges. A table that is never merged into can use no keys and gets one bucket.
        """
        old = self.state()
        new = TableState(old.generation + 1, df.schema, Bucketing.suiting(df, keys))
        return self._write(
            old, new, keys, df, old.homes.keys(), F.count("*").alias("rows"), *metrics
        )

    def import_rows(self, df: DataFrame) -> StagedWrite:
        """Like ``overwrite``, for input that is cheap to read several times.

        A large table gets wider buckets, and is shuffled only if the input is not already clustered by bucket.
        """
        if df.count() <= get_max_group_rows(self.spark):
            return self.overwrite(df)
        old, keys = self.state(), ("id",)
        new = TableState(
            old.generation + 1,
            df.schema,
            Bucketing.suiting(df, keys, large=True).sized_for(df),
        )
        if not is_clustered_by_bucket(df, new.bucketing.of_row(df)):
            return self._write(old, new, keys, df, old.homes.keys()).commit()
        return self._write(
            old, new, keys, df.limit(0), old.homes.keys(), unmoved=df
        ).commit()

    def rebucket(self) -> StagedWrite:
        """Rewrite the table using the session's current bucketing config."""
        state = self.state()
        return self.prepare_overwrite(
            self.read(provenance=True), [state.bucketing.column, "id"]
        ).commit(**state.notes)

    def merge(self, batch_df: DataFrame, keys: Sequence[str] = ("id",)) -> StagedWrite:
        """Upsert a batch: insert new keys, replace the rows of existing keys and keep all other rows."""
        return self.prepare_merge(batch_df, keys).commit()

    def prepare_merge(
        self,
        batch_df: DataFrame,
        keys: Sequence[str] = ("id",),
        stale: DataFrame | None = None,
        tally_by: Sequence[str] = (),
    ) -> StagedWrite:
        """Stage an upsert without committing it.

        Keys must not be null. Existing rows are deleted if their key is in ``stale``, which defaults to the
        batch. New fields and wider numeric types evolve the schema (see ``widen``), and older rows read as null
        in the new fields. Only buckets that gain or lose a row are rewritten.
        If ``StagedWrite.count_replaced`` will be called, pass its grouping columns as ``tally_by``.
        """
        old, new, batch_df = self._admit(batch_df, keys)
        count_metric = F.count("*").alias("rows")
        if not old.homes:
            return self._write(old, new, keys, batch_df, (), count_metric)
        snapshot = Snapshot(
            batch_df,
            count_metric,
            collect_set(new.bucketing.of_row(batch_df)).alias("buckets"),
        )
        keys_df = (snapshot.rows if stale is None else stale).select(*keys)
        buckets = set(snapshot.totals["buckets"])
        # If a key moves to another event, its old row may be in a bucket that the batch does not write to.
        if stale is not None or buckets and new.bucketing.column not in keys:
            buckets |= self._others_holding(old, keys_df, buckets)
        if not buckets:
            return StagedWrite(
                self,
                old,
                new,
                self._draft(),
                keys,
                totals=snapshot.totals,
                brought=lambda: snapshot.rows,
            )
        is_large = snapshot.totals["rows"] > get_max_group_rows(self.spark)
        is_clustered = is_large and is_clustered_by_bucket(
            snapshot.rows, new.bucketing.of_row(batch_df)
        )
        key_count = snapshot.totals["rows"] if stale is None else None
        staged = self._rewrite(
            old,
            new,
            buckets,
            keys_df,
            lambda _: snapshot.rows,
            is_clustered,
            key_count,
            tally_by,
        )
        if stale is not None:
            staged = replace(staged, marked=None, tally=None)
        return replace(staged, totals=snapshot.totals, brought=lambda: snapshot.rows)

    def prepare_newest(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        batch_buckets: Collection[int] | None = None,
        min_version: int | None = None,
        count: int | None = None,
    ) -> StagedWrite:
        """Stage an upsert that keeps the latest row per key, existing or incoming, by the ``order`` columns.

        The batch is read more than once, so materialize it first if it is expensive to compute. If the buckets
        of all its rows were collected at that point, pass them as ``batch_buckets`` to avoid recomputing them.
        If every batch row has at least ``min_version`` in the first ``order`` column, existing rows below that
        value are known to be superseded, and Parquet statistics let the comparison skip reading them.
        Given the batch's row ``count``, a small batch is merged in a single pass over the affected buckets.
        """
        old, new, batch_df = self._admit(batch_df, keys)
        if not old.homes:
            return self._write(old, new, keys, latest(batch_df, keys, order), ())
        buckets = (
            self._touched(old, batch_df, keys)
            if batch_buckets is None
            else set(batch_buckets)
        )
        if batch_buckets and old.bucketing.column not in keys:
            buckets |= self._others_holding(old, batch_df.select(*keys), buckets)
        existing_df = self._rows_in(new, buckets)
        keys_df = batch_df.select(*keys)

        def select_latest(matched_df: DataFrame) -> DataFrame:
            if min_version is not None:
                # Files that lack the column have no statistics for it.
                has_version_column = order[0].lower() in map(
                    str.lower, old.schema.names
                )
                matched_df = matched_df.filter(
                    col(order[0]) >= min_version if has_version_column else lit(False)
                )
            return latest(union_batches([matched_df, batch_df]), keys, order)

        # Clear ``marked``: a matched row is not replaced if it is newer than the incoming rows.
        staged = replace(
            self._rewrite(old, new, buckets, keys_df, select_latest, key_count=count),
            marked=None,
        )
        return replace(
            staged,
            brought=lambda: materialize(
                filter_newer_records(
                    latest(batch_df, keys, order), existing_df, keys, order
                )
            ),
        )

    def prepare_append(self, df: DataFrame, keys: Sequence[str]) -> StagedWrite:
        """Stage an insert of the rows whose keys are not in the table. ``df`` is read more than once."""
        old, new, df = self._admit(df, keys)
        if not old.homes:
            return self._write(old, new, keys, df, ())
        buckets = self._touched(old, df, keys)
        existing_df = self._rows_in(new, buckets)
        inserts_df = anti_join(df, existing_df, keys)
        staged = self._write(
            old, new, keys, union_batches([existing_df, inserts_df]), buckets
        )
        return replace(staged, brought=lambda: materialize(inserts_df))

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> StagedWrite:
        """Insert the rows whose keys are not in the table."""
        return self.prepare_append(df, keys).commit()

    def annotate(self, **notes: Any) -> None:
        """Commit ``notes`` as a metadata-only update."""
        old = self.state()
        StagedWrite(
            self, old, replace(old, generation=old.generation + 1), self._draft()
        ).commit(**notes)

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write as the next generation. Fails if another writer already committed that generation."""
        state = staged.new
        metadata = {
            "schema": state.schema.jsonValue(),
            "bucketing": asdict(state.bucketing),
            "notes": state.notes,
        }
        metadata["generations"] = sorted({state.generation, *state.homes.values()})
        metadata["sizes"] = sorted(state.sizes.items())
        files.write_text(
            self.spark, f"{staged.draft.path}/{METADATA_FILE}", json.dumps(metadata)
        )
        staged.draft.publish(self._folder(state.generation))

    def retired_folders(self) -> list[str]:
        """List directories superseded by later generations. The table owner can delete them once nothing reads them."""
        state, obsolete_paths = self.state(), []
        live_generations = {state.generation, *state.homes.values()}
        for gen, buckets in sorted(self._folders().items()):
            replaced_paths = [
                f"{self._folder(gen)}/{BUCKET}={bucket}"
                for bucket in buckets
                if state.homes[bucket] != gen
            ]
            obsolete_paths += (
                replaced_paths if gen in live_generations else [self._folder(gen)]
            )
        return obsolete_paths

    def _admit(
        self, batch_df: DataFrame, keys: Sequence[str]
    ) -> tuple[TableState, TableState, DataFrame]:
        """Return the current state, the provisional next state and the batch upcast to the evolved schema."""
        old = self.state()
        schema = widen(old.schema, batch_df.schema)
        batch_df = upcast_columns(batch_df, schema)
        bucketing = old.bucketing if old.homes else Bucketing.suiting(batch_df, keys)
        return (
            old,
            TableState(
                old.generation + 1, schema, bucketing, old.notes, old.homes, old.sizes
            ),
            batch_df,
        )

    def _rows_in(self, state: TableState, buckets: Collection[int]) -> DataFrame:
        return self.scan(state).filter(col(BUCKET).isin(*buckets)).drop(BUCKET)

    def _holding(self, state: TableState, keys: DataFrame) -> DataFrame:
        """Return the bucket id of each existing row that matches ``keys``. Only the key columns are scanned."""
        return (
            self.scan(state)
            .filter(state.near(keys))
            .join(keys, keys.columns, "left_semi")
            .select(BUCKET)
        )

    def _others_holding(
        self, state: TableState, keys: DataFrame, known_buckets: Collection[int]
    ) -> set[int]:
        """Find buckets outside ``known_buckets`` that contain any of the keys. Skips the scan if all are known."""
        if state.homes.keys() <= set(known_buckets):
            return set()
        return _collect_bucket_ids(
            self._holding(state, keys).filter(~col(BUCKET).isin(*known_buckets))
        )

    def _touched(
        self, state: TableState, batch_df: DataFrame, keys: Sequence[str]
    ) -> set[int]:
        """Find the buckets that the batch writes to or that contain its keys. Single-bucket tables skip the lookup."""
        if len(state.homes) == 1:
            return set(state.homes)
        buckets_df = batch_df.select(state.bucketing.of_row(batch_df))
        if state.bucketing.column not in keys:
            buckets_df = buckets_df.union(self._holding(state, batch_df.select(*keys)))
        return _collect_bucket_ids(buckets_df)

    def _rewrite(
        self,
        old: TableState,
        new: TableState,
        buckets: Collection[int],
        keys_df: DataFrame,
        build_replacements: Transform,
        is_clustered: bool = False,
        key_count: int | None = None,
        tally_by: Sequence[str] = (),
    ) -> StagedWrite:
        """Rewrite ``buckets``, replacing the rows that match ``keys_df`` with the output of ``build_replacements``.

        If the unmatched rows need no shuffle and ``is_clustered`` is set, the replacements are not shuffled either.
        For ``key_count`` and ``tally_by``, see ``split_without_shuffle``.
        """
        existing_df = self._rows_in(new, buckets)
        keys = keys_df.columns
        if split := split_without_shuffle(
            existing_df, keys_df, old.size_of(buckets), key_count, tally_by
        ):
            matched_df, unmatched_df, counts_df = split
            upserts_df = build_replacements(matched_df)
            shuffle_df, unmoved = (
                (upserts_df.limit(0), union_batches([unmatched_df, upserts_df]))
                if is_clustered
                else (upserts_df, unmatched_df)
            )
            return replace(
                self._write(old, new, keys, shuffle_df, buckets, unmoved=unmoved),
                marked=matched_df,
                tally=counts_df,
            )
        matched_df, unmatched_df = (
            existing_df.join(keys_df, keys, how) for how in ("left_semi", "left_anti")
        )
        return self._write(
            old,
            new,
            keys,
            union_batches([build_replacements(matched_df), unmatched_df]),
            buckets,
        )

    def _write(
        self,
        old: TableState,
        new: TableState,
        keys: Sequence[str],
        df: DataFrame,
        replaced_buckets: Collection[int],
        *metrics: Column,
        unmoved: DataFrame | None = None,
    ) -> StagedWrite:
        """Stage ``df`` in place of ``replaced_buckets``. Rebalancing splits large buckets and coalesces small ones.

        Rows are sorted so that Parquet statistics support filters on events and keys. Any additional rows in
        ``unmoved`` are written without a shuffle and keep their existing order.
        Per-bucket row counts are observed during the write, which saves the next merge a scan.
        """

        def with_bucket(input_df: DataFrame) -> DataFrame:
            input_df = conform_to_schema(input_df, new.schema)
            return input_df.withColumn(BUCKET, new.bucketing.of_row(input_df))

        def observe_metrics(input_df: DataFrame) -> DataFrame:
            return input_df.observe(observation, expr(_BUCKET_SIZES_EXPR), *metrics)

        staging_dir = self._draft()
        observation = Observation()
        rebalanced_df = with_bucket(df).hint("rebalance", BUCKET)
        order = [
            BUCKET,
            *(
                name
                for name in dict.fromkeys([new.bucketing.column, *keys])
                if name in new.schema.names
            ),
        ]
        if unmoved is None:
            observe_metrics(rebalanced_df).sortWithinPartitions(*order).write.mode(
                "append"
            ).partitionBy(BUCKET).parquet(staging_dir.path)
        else:
            combined_df = rebalanced_df.sortWithinPartitions(*order).unionByName(
                with_bucket(unmoved)
            )
            write_partitioned_unsorted(
                observe_metrics(combined_df), BUCKET, staging_dir.path
            )

        written = {
            int(path.rpartition("=")[2])
            for path in files.matching(self.spark, f"{staging_dir.path}/{BUCKET}=*")
        }
        emptied = (old.homes.keys() & replaced_buckets) - written
        for bucket in emptied:
            files.make_dirs(self.spark, f"{staging_dir.path}/{BUCKET}={bucket}")
        observed_metrics = observation.get
        sizes = {
            bucket: size for bucket, size in old.sizes.items() if bucket not in written
        }
        sizes |= dict.fromkeys(emptied, 0) | dict(observed_metrics.pop("_sizes"))
        new = replace(
            new,
            homes=old.homes | dict.fromkeys(written | emptied, new.generation),
            sizes=sizes,
        )
        return StagedWrite(
            self,
            old,
            new,
            staging_dir,
            keys,
            sorted(written | emptied),
            observed_metrics,
        )

    def _draft(self) -> files.TempDirectory:
        return files.TempDirectory(self.spark, f"{self.path}/_drafts", "rows")

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{GENERATION}={generation}"

    def _last_generation(self) -> int:
        paths = files.matching(self.spark, f"{self.path}/{GENERATION}=*")
        return max((int(path.rpartition("=")[2]) for path in paths), default=0)

    def _folders(
        self, generations: Collection[int] | None = None
    ) -> dict[int, list[int]]:
        """List the buckets in each of ``generations`` (default: all). Raises if a requested generation is missing."""
        buckets_by_gen: dict[int, list[int]] = {}
        generation_glob = (
            "{" + ",".join(map(str, generations)) + "}" if generations else "*"
        )
        for path in files.matching(
            self.spark, f"{self.path}/{GENERATION}={generation_glob}/*"
        ):
            gen, bucket = re.search(rf"=(\d+)/(?:{BUCKET}=(\d+)|[^/]*)$", path).groups()
            buckets_by_gen.setdefault(int(gen), []).extend(
                [int(bucket)] if bucket else []
            )
        if missing := set(generations or ()) - buckets_by_gen.keys():
            raise FileNotFoundError(
                f"{self._folder(min(missing))} holds current rows, but is gone"
            )
        return buckets_by_gen


def _collect_bucket_ids(buckets_df: DataFrame) -> set[int]:
    return {bucket for (bucket,) in buckets_df.distinct().collect()}


def _read_buckets(
    spark: SparkSession, schema: StructType, base_path: str, paths: Sequence[str]
) -> DataFrame:
    reader = spark.read.schema(
        StructType([*schema, StructField(BUCKET, IntegerType())])
    )
    return reader.option("basePath", base_path).parquet(*paths).drop(GENERATION)


@dataclass(frozen=True)
class Store:
    """A collection of named tables under one root directory."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for invalid input of the given kind."""
        return self.table(f"quarantine/{name}")

    def set_aside(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows to a quarantine table. Idempotent: keys that are already quarantined are skipped."""
        self.quarantine(name).append_new(df, keys)

    def read(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.table(name).read()

    def read_all(self, *names: str, events: Ids | None = None) -> dict[str, DataFrame]:
        """Read the named tables, all of which must exist. For ``events``, see ``Table.read``."""
        tables = {name: self.table(name).read(events=events) for name in names}
        if missing := [name for name, df in tables.items() if df is None]:
            raise MissingTableError(
                f"{self.root} has no {', '.join(missing)}; refresh it first"
            )
        return tables

    def import_tables(self, tables: Mapping[str, DataFrame]) -> Store:
        """Overwrite each named table with its DataFrame."""
        map_concurrently(
            self.spark, lambda name: self.table(name).import_rows(tables[name]), tables
        )
        return self


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory, which is kept until the application ends."""
    return Store(spark, create_scratch_folder(spark, "store").path)
