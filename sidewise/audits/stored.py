"""Cross-table consistency checks that detect stale or partial loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from sidewise.functions.alliances import match_team_ids
from sidewise.operators.fields import union_batches, union_with_label
from sidewise.operators.selection import anti_join
from sidewise.operators.skew import lookup_join
from sidewise.ratings.sides import (
    outcome_conditions,
    filter_played_qualifiers,
    seats,
    sides,
)


def reconcile_standings(rankings: DataFrame, matches: DataFrame) -> DataFrame:
    """Recompute each ranking's win-loss record and points from qualification matches and flag whether it ``agrees``."""
    keys = ["event_id", "division_id", "team_id"]
    match_totals = (
        seats(sides(filter_played_qualifiers(matches), "event_id", "division_id"))
        .groupBy(*keys)
        .agg(
            *(
                count_if(condition).alias(f"counted_{name}")
                for name, condition in outcome_conditions().items()
            ),
            F.sum("score").alias("counted_points"),
        )
    )
    metric_cols = match_totals.columns[len(keys) :]
    agrees = array(*metric_cols) == array("wins", "losses", "ties", "total_points")
    joined = lookup_join(
        rankings.dropna(subset=keys), match_totals, keys, "left"
    ).fillna(0, metric_cols)
    return joined.select(
        col("id").alias("ranking_id"), *keys, *metric_cols, agrees.alias("agrees")
    )


def find_orphan_references(
    events: DataFrame, teams: DataFrame, matches: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return event and team ids that matches or rankings reference but the store lacks, with reference counts."""

    def find_missing_ids(
        parent_df: DataFrame, match_refs: DataFrame, ranking_refs: DataFrame
    ) -> DataFrame:
        sources = {
            "match_rows": match_refs.toDF("id"),
            "ranking_rows": ranking_refs.toDF("id"),
        }
        reference_counts = (
            union_with_label(sources, "source")
            .dropna()
            .groupBy("id")
            .agg(
                *(count_if(col("source") == source).alias(source) for source in sources)
            )
        )
        return anti_join(reference_counts, parent_df, ["id"]).withColumnRenamed(
            "id", "missing_id"
        )

    orphans_by_kind = {
        "event": find_missing_ids(
            events, matches.select("event_id"), rankings.select("event_id")
        ),
        "team": find_missing_ids(
            teams, matches.select(explode(match_team_ids())), rankings.select("team_id")
        ),
    }
    return union_with_label(orphans_by_kind, "kind")


def reconcile_attendance(
    attendance: DataFrame, matches: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Count the teams that signed up, played and were ranked per event, and the mismatches between those sets."""
    keys = ["event_id", "team_id"]
    sources = {
        "signed_up": attendance,
        "played": matches.filter(col("scored")).withColumn(
            "team_id", explode(match_team_ids())
        ),
        "ranked": rankings,
    }
    combined = union_batches(
        df.select(*keys, lit(True).alias(name)) for name, df in sources.items()
    )
    team_flags = (
        combined.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*((count(name) > 0).alias(name) for name in sources))
    )
    signed_up, played, ranked = map(col, sources)
    return team_flags.groupBy("event_id").agg(
        *(count_if(name).alias(name) for name in sources),
        count_if(signed_up & ~played).alias("no_shows"),
        count_if(played & ~signed_up).alias("walk_ins"),
        count_if(played & ~ranked).alias("unranked"),
    )
