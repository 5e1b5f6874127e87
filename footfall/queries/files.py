"""Queries that import and export the files exchanged between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.vectors import vector_status
from footfall.jobs.loading import import_graph, ingest_ratings
from footfall.jobs.workspace import Workspace
from footfall.operators.serving import index_entries
from footfall.plans.lineage import new_checkpoint_path
from footfall.queries.sql_parts import (
    RATINGS_BATCH_CTE,
    EDGES_CTE,
    INDEX_ENTRIES_CTE,
    PAIRS_CTE,
    PLAIN_ID_PATTERN,
    WHITESPACE_CHARS,
    WALKS_CTE,
)
from footfall.queries.tables import Tables
from footfall.sources import index
from footfall.sources.adjacency import counter_text, read_adjacency, write_graph
from footfall.sources.index_object import read_index_object, write_index_object
from footfall.sources.lines import validation_report
from footfall.sources.pairs import read_pairs, write_pairs
from footfall.sources.ratings import parse_ratings
from footfall.sources.vectors import load_vectors, save_vectors
from footfall.sources.walks import read_walks, write_walks


def ratings_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the well-formed lines of the ratings file into a typed table."""
    return ingest_ratings(
        spark,
        Tables(spark, sf_dir).as_files("rating_lines"),
        new_checkpoint_path(spark, "ingest"),
    )


RATINGS_INGEST_SQL = (
    f"WITH {RATINGS_BATCH_CTE} SELECT uid, iid, rating, ts FROM delivery"
)


def ratings_file_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the ratings file, reporting the line count and first line number for each `verdict`."""
    return validation_report(
        parse_ratings(Tables(spark, sf_dir).read("rating_lines")), strict=False
    )


RATINGS_FILE_CHECK_SQL = f"""
WITH {RATINGS_BATCH_CTE} SELECT verdict, count(*) AS n_lines, min(line_no) AS first_line_no FROM checked_lines GROUP BY verdict
"""


def adjacency_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the stored graph through an adjacency file, returning each source with its counter as text."""
    workspace = Workspace(new_checkpoint_path(spark, "export"))
    write_graph(
        Tables(spark, sf_dir).edges(),
        workspace.graph,
        "text",
        workspace.quarantine("edges"),
    )
    return read_adjacency(spark, workspace.graph, "text").withColumn(
        "counter", counter_text(F.col("counter"))
    )


ADJACENCY_EXPORT_SQL = f"""
WITH {EDGES_CTE}
SELECT src AS iid, '{{' || string_agg('''' || dst || ''': ' || weight, ', ' ORDER BY dst) || '}}' AS counter
FROM edges WHERE regexp_full_match(src, '{PLAIN_ID_PATTERN}') AND regexp_full_match(dst, '{PLAIN_ID_PATTERN}') GROUP BY src
"""


def adjacency_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the edges from the well-formed lines of the adjacency file."""
    return import_graph(
        spark,
        Tables(spark, sf_dir).as_files("adjacency_lines"),
        new_checkpoint_path(spark, "import"),
    )


ADJACENCY_IMPORT_SQL = rf"""
WITH sources AS (
    SELECT split_part(line, ',', 1) AS src,
        string_split(regexp_extract(line, '^[^,]*,"?\{{(.*)\}}"?$', 1), ', ') AS entries
    FROM (SELECT trim(raw_line, {WHITESPACE_CHARS}) AS line FROM adjacency_lines)
    WHERE regexp_full_match(line, '{PLAIN_ID_PATTERN},(\{{.*\}}|"\{{.*\}}")')),
listed AS (
    SELECT src, unnest(entries) AS entry FROM sources
    WHERE len([e FOR e IN entries IF NOT regexp_full_match(e, '''{PLAIN_ID_PATTERN}'': [1-9][0-9]{{0,17}}')]) = 0)
SELECT src, split_part(entry, '''', 2) AS dst, sum(split_part(entry, ' ', 2)::BIGINT)::BIGINT AS weight
FROM listed GROUP BY src, dst
"""


def pairs_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and round-trip the validation file, returning each distinct pair with its occurrence count."""
    input_path = Tables(spark, sf_dir).as_files("pair_lines")
    workspace = Workspace(new_checkpoint_path(spark, "import"))
    write_pairs(
        read_pairs(spark, input_path, "text", workspace.quarantine("pairs")),
        workspace.pairs,
        "text",
    )
    cleaned_pairs = read_pairs(spark, workspace.pairs, "text")
    return cleaned_pairs.groupBy("in_item", "out_item", "label").agg(
        F.count("*").alias("copies")
    )


PAIRS_IMPORT_SQL = f"WITH {PAIRS_CTE} SELECT in_item, out_item, label, count(*) AS copies FROM pairs GROUP BY ALL"


def walks_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and round-trip the walk corpus, returning each walk with its length."""
    input_path = Tables(spark, sf_dir).as_files("walk_lines")
    output_path = new_checkpoint_path(spark, "walks")
    write_walks(read_walks(spark, input_path, "text"), output_path, "text")
    return read_walks(spark, output_path, "text").withColumn("n_tokens", F.size("walk"))


WALKS_IMPORT_SQL = (
    f"WITH {WALKS_CTE} SELECT walk, len(walk)::INT AS n_tokens FROM walks"
)


def vectors_save_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored vector's status and, if it is usable, its value after a save/load round trip."""
    tables = Tables(spark, sf_dir)
    path = new_checkpoint_path(spark, "vectors")
    save_vectors(tables.vectors(), path)
    statuses = tables.read("item_vectors").select(
        "iid", vector_status(F.col("vector")).alias("status")
    )
    return statuses.join(load_vectors(spark, path), "iid", "left")


VECTORS_SAVE_LOAD_SQL = """
SELECT iid,
    CASE WHEN v.vector IS NULL THEN 'missing'
        WHEN len(v.vector) <> 128 THEN 'wrong_length'
        WHEN len([x FOR x IN v.vector IF isfinite(x)]) < 128 THEN 'not_finite'
        WHEN len([x FOR x IN v.vector IF x <> 0]) = 0 THEN 'zero'
        ELSE 'usable' END AS status,
    CASE WHEN status = 'usable' THEN v.vector END AS vector
FROM item_vectors v
"""


def index_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the serving index through JSON, returning one row per list entry."""
    path = new_checkpoint_path(spark, "index")
    index.write_index(Tables(spark, sf_dir).read("served_lists"), path)
    return index_entries(index.read_index(spark, path))


INDEX_EXPORT_SQL = f"""
WITH {INDEX_ENTRIES_CTE}
SELECT iid, position, rec FROM entries UNION ALL SELECT iid, 0, NULL FROM served_lists WHERE len(recs) = 0
"""


def index_object_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the serving index through a single-file JSON object, including each member's raw text."""
    path = f"{new_checkpoint_path(spark, 'index')}/index.json"
    write_index_object(Tables(spark, sf_dir).read("served_lists"), path)
    return read_index_object(spark, path)


INDEX_OBJECT_FILE_SQL = rf"""
WITH {INDEX_ENTRIES_CTE},
quoted AS (
    SELECT id, '"' || array_to_string([
        CASE WHEN point IN (34, 92) THEN '\' || chr(point)
            WHEN point IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[point - 7]
            WHEN point BETWEEN 32 AND 126 THEN chr(point)
            WHEN point < 65536 THEN printf('\u%04x', point)
            ELSE printf('\u%04x\u%04x', 55232 + point // 1024, 56320 + point % 1024) END
        FOR point IN [unicode(id[i + 1]) FOR i IN range(length(id))]], '') || '"' AS json
    FROM (SELECT iid AS id FROM served_lists UNION SELECT rec FROM entries)
), lists AS (
    SELECT iid, string_agg(coalesce(json, 'null'), ', ' ORDER BY position) AS listed
    FROM entries LEFT JOIN quoted ON rec = id GROUP BY iid
)
SELECT iid, json || ': [' || coalesce(listed, '') || ']' AS member, recs
FROM served_lists JOIN quoted ON iid = id LEFT JOIN lists USING (iid)
"""


def export_key_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the commands that bulk-load the serving index into a key-value store, and return them as written."""
    return index.export_key_values(
        Tables(spark, sf_dir).read("served_lists"),
        new_checkpoint_path(spark, "commands"),
    )


EXPORT_KEY_VALUES_SQL = rf"""
WITH {INDEX_ENTRIES_CTE},
words AS (SELECT iid, position, rec FROM entries WHERE rec IS NOT NULL UNION ALL SELECT iid, 0, iid FROM served_lists)
SELECT iid, 'RPUSH ' || string_agg(
    '"' || replace(replace(regexp_replace(rec, '[\\"]', '\\\0', 'g'), chr(10), '\n'), chr(13), '\r') || '"',
    ' ' ORDER BY position) AS command
FROM words GROUP BY iid HAVING count(*) > 1
"""
