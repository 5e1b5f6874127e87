"""Jobs that merge an incremental batch into a stored table.

Merges are idempotent by batch id: replaying a batch, or retrying it after an interruption, applies its changes
only once and returns the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.interactions import (
    is_positive_rating,
    next_item_graph,
    positive_feedback,
)
from footfall.operators.updates import (
    EVENT_KEY,
    add_graphs,
    merge_index,
    one_rating_per_event,
    rating_changes,
    step_changes,
    unseen_rows,
)
from footfall.plans.lineage import materialize
from footfall.settings import GraphSettings
from footfall.sources.index import INDEX_SCHEMA
from footfall.sources.keyed_table import KeyedTable
from footfall.sources.lines import validate_and_quarantine, write_table
from footfall.sources.ratings import RATINGS_SCHEMA, parse_ratings

EDGES_SCHEMA = "src string, dst string, weight bigint"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the rating history table at `path`, keyed by (uid, iid, ts)."""
    return KeyedTable(spark, path, RATINGS_SCHEMA, EVENT_KEY)


def graph_table(
    spark: SparkSession, path: str, retention: int | None = None
) -> KeyedTable:
    """Return the graph table at `path`, keyed by (src, dst)."""
    return KeyedTable(spark, path, EDGES_SCHEMA, ["src", "dst"], retention)


def index_table(
    spark: SparkSession, path: str, retention: int | None = None
) -> KeyedTable:
    """Return the index table at `path`, keyed by iid."""
    return KeyedTable(spark, path, INDEX_SCHEMA, ["iid"], retention)


def load_history(
    history: KeyedTable, ratings: DataFrame, quarantine_path: str
) -> KeyedTable:
    """Initialize the history table from raw ratings. Rows with a null key are written to `quarantine_path`."""
    write_table(
        ratings.filter(" OR ".join(f"{name} IS NULL" for name in EVENT_KEY)),
        quarantine_path,
    )
    return history.create(one_rating_per_event(ratings))


def upsert_rating_batch(
    history: KeyedTable, batch_id: str, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert numbered rating lines into the history, and return every event with its `action`."""
    existing = history.read(before=batch_id)
    changes = materialize(
        rating_changes(
            existing, validate_and_quarantine(parse_ratings(lines), quarantine_path)
        )
    )
    history.upsert(batch_id, changes)
    unchanged = existing.join(
        changes.filter(F.col("action") == "updated"), EVENT_KEY, "left_anti"
    )
    return changes.unionByName(unchanged.withColumn("action", F.lit("unchanged")))


def add_batch_to_graph(
    graph: KeyedTable,
    batch_id: str,
    lines: DataFrame,
    quarantine_path: str,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Add the item transitions within a batch of rating lines to the graph, regardless of year.

    Returns every edge with its weight before and after the update.
    """
    positives = positive_feedback(
        validate_and_quarantine(parse_ratings(lines), quarantine_path),
        settings.min_rating,
    )
    batch_edges = materialize(next_item_graph(positives, max_gap=settings.max_gap))
    graph.add(batch_id, batch_edges)
    return add_graphs(graph.read(before=batch_id), batch_edges)


def apply_late_ratings(
    graph: KeyedTable,
    batch_id: str,
    history: DataFrame,
    late_ratings: DataFrame,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Update the graph built from `history` with late-arriving ratings that are not already in it.

    Returns the changed edges with `old_weight` and `new_weight`. Edges whose weight drops to 0 are deleted.
    """
    existing, late_ratings = (
        df.filter(is_positive_rating(settings.min_rating)).select(*EVENT_KEY, "rating")
        for df in (history, late_ratings)
    )
    new_events = materialize(unseen_rows(late_ratings, existing).drop("rating"))
    changes = materialize(
        step_changes(existing.drop("rating"), new_events, settings.max_gap)
    )
    graph.add(batch_id, changes)
    report = add_graphs(graph.read(before=batch_id), changes).filter(
        F.col("added_weight") != 0
    )
    return report.select(
        "src", "dst", "old_weight", F.col("weight").alias("new_weight")
    )


def upsert_index(index: KeyedTable, batch_id: str, updates: DataFrame) -> DataFrame:
    """Upsert the recommendation lists in `updates`, and return every list with its `action`."""
    report = materialize(merge_index(index.read(before=batch_id), updates))
    index.upsert(batch_id, report.filter(F.col("action").isin("inserted", "updated")))
    return report
