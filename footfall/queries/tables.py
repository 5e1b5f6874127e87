"""Input tables and derived DataFrames shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.maintenance import EDGES_SCHEMA
from footfall.operators.graph import clean_edges
from footfall.operators.interactions import positive_feedback
from footfall.operators.vectors import filter_valid_vectors
from footfall.plans.lineage import new_checkpoint_path
from footfall.sources.index import INDEX_SCHEMA
from footfall.sources.lines import LINES_SCHEMA, select_valid_records, write_lines
from footfall.sources.pairs import parse_pairs
from footfall.sources.ratings import RATINGS_SCHEMA
from footfall.sources.vectors import VECTORS_SCHEMA
from footfall.sources.walks import parse_walks

# Tables not listed here (events, lineitem, orders) use the schema inferred from their Parquet files.
SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "view_events": "view_id bigint, visitor_id bigint, product_code string, viewed_at timestamp, "
    "client_clock double, received_at timestamp, counter int",
    "lookup_requests": "request_id bigint, item string, k int, requested_at timestamp",
    "graph_edges": EDGES_SCHEMA,
    "item_vectors": VECTORS_SCHEMA,
    "cell_centroids": "cell bigint, centroid array<double>",
    "served_lists": INDEX_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "adjacency_lines": LINES_SCHEMA,
    "pair_lines": LINES_SCHEMA,
    "walk_lines": LINES_SCHEMA,
}


class Tables:
    """Reader for a directory of `<name>.parquet` tables. A `*_lines` table stores a text file as one row per line."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw table, using its schema from `SCHEMAS` if one is defined."""
        reader = (
            self._spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self._spark.read
        )
        return reader.parquet(self.path(name))

    def as_files(self, name: str) -> str:
        """Export a `*_lines` table as text files and return the output directory."""
        output_dir = new_checkpoint_path(self._spark, name)
        write_lines(self.read(name), "raw_line", output_dir)
        return output_dir

    def likes(self) -> DataFrame:
        """Return the ratings of 4 or higher that have no null fields."""
        return positive_feedback(self.read("ratings"))

    def edges(self) -> DataFrame:
        """Return the valid edges of the stored graph, aggregated to one row per edge."""
        return clean_edges(self.read("graph_edges"))

    def pairs(self) -> DataFrame:
        """Return the well-formed validation pairs with their `line_no`."""
        return select_valid_records(parse_pairs(self.read("pair_lines")))

    def walks(self) -> DataFrame:
        """Return the stored walk corpus, using the line number as `walk_id`."""
        return parse_walks(self.read("walk_lines")).withColumnRenamed(
            "line_no", "walk_id"
        )

    def vectors(self) -> DataFrame:
        """Return the valid item vectors."""
        return filter_valid_vectors(self.read("item_vectors"))

    def centroids(self) -> DataFrame:
        """Return the valid IVF cell centroids."""
        return filter_valid_vectors(self.read("cell_centroids"), column="centroid")
