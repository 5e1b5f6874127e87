"""Jobs that build an index from stored vectors and query a published index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.jobs.workspace import Workspace
from footfall.operators.cells import cell_sizes, ivf_assign, ivf_train
from footfall.operators.neighbors import build_index
from footfall.operators.serving import recommend
from footfall.operators.vectors import normalize_vectors
from footfall.plans.ordering import with_row_index
from footfall.settings import IndexSettings
from footfall.sources.index import read_index, write_index
from footfall.sources.lines import write_table


def train_centroids(
    vectors: DataFrame, output_path: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Train IVF centroids and write (cell, centroid, n_members) for the non-empty cells, renumbered from 0."""
    centroids = ivf_train(vectors, settings.nlist, settings.seed)
    non_empty_cells = with_row_index(
        cell_sizes(ivf_assign(vectors, centroids)), ["cell"], "place"
    )
    renumbered = centroids.join(non_empty_cells, "cell").selectExpr(
        "int(place) AS cell", "centroid", "cell_size AS n_members"
    )
    return write_table(renumbered, Workspace(output_path).centroids)


def assign_cells(
    vectors: DataFrame, centroids: DataFrame, output_path: str
) -> DataFrame:
    """Write each item's normalized vector with its assigned `cell` and its `score` against that cell's centroid."""
    return write_table(
        normalize_vectors(ivf_assign(vectors, centroids)), Workspace(output_path).cells
    )


def publish_index(
    vectors: DataFrame, output_path: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build and publish an index from stored vectors without retraining, then read it back."""
    index_path = Workspace(output_path).index
    write_index(build_index(vectors, settings), index_path)
    return read_index(vectors.sparkSession, index_path)


def answer_requests(
    requests: DataFrame, index_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Look up (item, k) requests in the index published at `index_path` and write the responses to `output_path`."""
    return write_table(
        recommend(
            requests, read_index(requests.sparkSession, index_path, multiline=multiline)
        ),
        output_path,
    )
