"""Weighted SimHash document fingerprints and Hamming-distance neighbour search in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.lists import constant_array, evaluate_once
from footfall.llm.buckets import drop_singleton_buckets
from footfall.llm.simhash import table_masks
from footfall.plans.lineage import materialize
from footfall.plans.shapes import require_columns
from footfall.plans.skew import join_aggregate
from footfall.plans.spreading import get_parallelism

BITS = 64
# Longer words tend to be rarer and more informative, up to about this length.
MAX_TERM_WEIGHT = 12
CHUNK_ROWS = 256
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
)


def fingerprint_documents(
    docs: DataFrame, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `key_cols` and a bigint SimHash `fingerprint` for each document.

    Terms are the lower-cased runs of letters, marks and digits in the full `text`, or character bigrams in scripts
    without spaces. A term's weight is its length, capped at 12, times 1 + floor(log2(occurrences)). The weight is added
    for each set bit of the term's XXH64 and subtracted for each unset bit, and bits with a positive sum are set. No
    corpus statistics are used, so fingerprints are comparable across runs.

    Null texts and texts with no terms get 0. Rows with the same key, which may be null, are aggregated, so repeating
    a document's row does not change its fingerprint. Other columns are ignored, and empty input returns no rows.
    """
    require_columns(docs, *key_cols, "text")
    words = _terms(F.coalesce("text", F.lit("")))
    key_aliases = [f"key_{i}" for i in range(len(key_cols))]
    words_df = docs.select(*(docs[f"`{name}`"] for name in key_cols), words).toDF(
        *key_aliases, "words"
    )
    terms_df = _weighted_terms(words_df, key_aliases)

    bit_sums = [f"sum(weight * ((hash >> {bit} & 1) * 2 - 1))" for bit in range(BITS)]
    bit_exprs = (
        f"shiftleft(if({bit_sum} > 0, 1L, 0L), {bit})"
        for bit, bit_sum in enumerate(bit_sums)
    )
    return (
        terms_df.groupBy(*key_aliases)
        .agg(F.expr(" | ".join(bit_exprs)))
        .toDF(*key_cols, "fingerprint")
    )


def _terms(text: Column) -> Column:
    delimiter = r"[^\p{L}\p{M}\p{N}]+"
    words = F.split(
        F.regexp_replace(F.lower(text), _UNSPACED_SCRIPT_PATTERN, " "), delimiter
    )
    bigrams = F.regexp_extract_all(
        text,
        F.lit(
            f"(?=({_UNSPACED_SCRIPT_PATTERN}{{2}}|(?<!{_UNSPACED_SCRIPT_PATTERN}){_UNSPACED_SCRIPT_PATTERN}))"
        ),
        1,
    )
    return F.when(
        text.rlike(_UNSPACED_SCRIPT_PATTERN), F.concat(words, bigrams)
    ).otherwise(F.split(F.lower(text), delimiter))


def _weighted_terms(docs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return (hash, weight) for each row's distinct `words`, counting within the row to avoid shuffling words."""
    words, ends = F.col("words"), F.col("ends")
    sorted_df = docs.select(
        *key_cols, evaluate_once(F.sort_array(words)).alias("words")
    )
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(words)),
        lambda end: ~words[end - 1].eqNullSafe(F.get(words, end)),
    )

    def to_term_count(end: Column, run_idx: Column) -> Column:
        return F.struct(
            words[end - 1].alias("term"),
            (end - F.coalesce(F.get(ends, run_idx - 1), F.lit(0))).alias("count"),
        )

    terms_df = sorted_df.withColumn("ends", evaluate_once(run_ends)).select(
        *key_cols, F.inline_outer(F.transform(ends, to_term_count))
    )
    weight = F.least(F.length("term"), F.lit(MAX_TERM_WEIGHT)) * F.length(
        F.bin("count")
    )
    return terms_df.select(
        *key_cols, F.xxhash64("term").alias("hash"), weight.alias("weight")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_close_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return (fingerprint, close), where `close` lists other fingerprints within `radius` bits as (fingerprint, n_rows).

    Each hash table is keyed on a subset of bit blocks (`table_masks`), and fingerprints in the same bucket are compared.
    Fingerprints are first deduplicated with their row counts, and nulls are dropped. Large buckets are split into
    chunks of about `chunk_rows`, and chunk pairs are compared in separate tasks. A fingerprint may therefore have
    several output rows, with each of its neighbours in exactly one of them.
    """
    require_columns(fingerprints, "fingerprint")
    masks = constant_array(table_masks(radius, key_blocks), "bigint")
    distinct_df = (
        fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n_rows")).dropna()
    )
    exploded_df = distinct_df.withColumn("mask", F.explode(masks))
    bucketed_df = exploded_df.withColumn(
        "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    n_chunks = F.ceil(F.col("bucket_size") / chunk_rows)
    chunks_df = materialize(
        drop_singleton_buckets(bucketed_df)
        .groupBy(
            "mask",
            "bucket",
            n_chunks.alias("n_chunks"),
            F.pmod(F.xxhash64("fingerprint"), n_chunks).alias("own"),
        )
        .agg(F.collect_list(F.struct("fingerprint", "n_rows")).alias("members"))
    )

    left_df = chunks_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    )
    right_df = left_df.selectExpr(
        "mask", "bucket", "other AS own", "own AS other", "members AS visitors"
    )
    join_keys = ["mask", "bucket", "own", "other"]
    n_partitions = get_parallelism(fingerprints.sparkSession)
    tiles_df = left_df.repartition(n_partitions, *join_keys).join(
        right_df.repartition(n_partitions, *join_keys), join_keys
    )

    def find_neighbors(member: Column) -> Column:
        def is_first_match(candidate: Column) -> Column:
            diff_bits = member["fingerprint"].bitwiseXOR(candidate["fingerprint"])
            first_matching_mask = F.get(
                F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
            )
            return F.bit_count(diff_bits).between(1, radius) & (
                first_matching_mask == F.col("mask")
            )

        return F.struct(
            member["fingerprint"].alias("fingerprint"),
            F.filter("visitors", is_first_match).alias("close"),
        )

    matches = F.filter(
        F.transform("members", find_neighbors), lambda entry: F.size(entry["close"]) > 0
    )
    return tiles_df.select(F.inline(matches))


def count_close_documents(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Add `n_close` to each row: the number of other rows with a fingerprint within `radius` bits.

    Any existing `n_close` column is replaced, and null fingerprints get null. The input is scanned several times.
    """
    n_rows = F.aggregate(
        "close.n_rows", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    neighbor_counts_df = find_close_fingerprints(
        fingerprints, radius, key_blocks
    ).select("fingerprint", n_rows.alias("n_rows"))
    grouped = neighbor_counts_df.union(
        fingerprints.select("fingerprint", F.lit(1))
    ).groupBy("fingerprint")
    totals_df = grouped.agg((F.sum("n_rows") - 1).alias("n_close"))
    return join_aggregate(
        fingerprints.drop("n_close"), totals_df, "fingerprint", "left"
    )
