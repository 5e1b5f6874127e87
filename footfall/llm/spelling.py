"""Group spelling variants under a canonical form chosen by corpus frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.reduced_words import find_one_edit_neighbors
from footfall.llm.urls import lower_ascii
from footfall.plans.lineage import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from footfall.plans.shapes import require_columns

# Matches ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least `min_length` letters in `text`, with A-Z lowercased.

    Null and empty texts produce no rows, long texts are not truncated, duplicate rows are not deduplicated, and
    other columns are ignored.
    """
    require_columns(docs, "doc_id", "text")
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    token = F.col("run")
    # `lower` is much faster, but only gives the required result for ASCII input.
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        lower_ascii(token)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_count_ratio: int = 10,
    n_symbols: int = 8,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each vocabulary word, given one row per `word` occurrence.

    The vocabulary contains words of at least `min_length` code points that occur `n` >= `min_count` times. `n_near`
    counts a word's neighbors: vocabulary words one code point insertion, deletion or substitution away. The most
    frequent neighbor (ties broken lexicographically) becomes the word's `form` if its count `form_n` is at least
    `min_count_ratio` * `n`; otherwise both are null. `root` is the end of the `form` chain and may be the word itself.

    Null words and other columns are ignored, there is no maximum word length, and an empty input returns no rows.
    `n_symbols` (see `find_one_edit_neighbors`) only affects performance.
    """
    require_columns(occurrences, "word")
    if min_count_ratio <= 1 or min(min_length, n_symbols) < 1:
        raise ValueError(
            "dominance must exceed 1, and min_length and n_symbols must be positive"
        )
    word_counts = occurrences.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    # Depending on the count prevents predicate pushdown, so length is computed per word rather than per occurrence.
    vocabulary = materialize(
        word_counts.filter(
            F.when(F.col("n") >= min_count, F.length("word")) >= min_length
        )
    )

    top_neighbor = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best")
    neighbor_stats = (
        find_one_edit_neighbors(vocabulary, n_symbols)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbor)
    )
    form = F.when(
        F.col("best.near_n") >= F.col("n").cast("decimal(20, 0)") * min_count_ratio,
        F.col("best"),
    )
    words = materialize(
        vocabulary.join(neighbor_stats, "word", "left").select(
            "word",
            form["near"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["near_n"].alias("form_n"),
        )
    )
    release_materialized(vocabulary)
    with_roots = words.join(_resolve_roots(words), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return (word, root) for words that have a form, using pointer jumping to double the links followed per pass.

    Counts grow geometrically along a chain, so chains are short and acyclic.
    """
    roots = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    n_updated = 1
    while n_updated:
        previous_roots = roots
        next_roots = roots.select("word", "root").join(
            roots.selectExpr("word AS root", "root AS next"), "root", "left"
        )
        next_roots = next_roots.selectExpr(
            "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
        )
        roots, metrics = materialize_with_metrics(
            next_roots, n_moved=F.count_if("moved")
        )
        n_updated = metrics["n_moved"]
        release_materialized(previous_roots)
    return roots.drop("moved")
