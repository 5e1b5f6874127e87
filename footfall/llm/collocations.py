"""Mine collocations: phrases whose words occur together far more often than apart, such as names and idioms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.count_streams import add_prefix_and_extension_counts
from footfall.llm.phrase_counts import frequent_phrases
from footfall.plans.ordering import prefix_sum
from footfall.plans.skew import join_aggregate

# Score of a phrase whose sub-phrases never occur outside it.
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_percent: int = 80,
) -> DataFrame:
    """Return (lang, phrase, n_words, count, left_count, right_count, n, score) for each language's collocations.

    Text is lowercased (A-Z only), split into segments on `.,;:!?` and line breaks, and tokenized on spaces and tabs.
    Candidates are n-grams of 2 to `max_words` words within a segment that occur at least `min_count` times in their
    language, including overlaps. `n` is the language's total word count. See `score_phrases` for the other columns.

    A null or missing `lang` defaults to 'und'. Null and blank texts contribute no words, long texts are not truncated,
    duplicate rows are each counted, extra columns are ignored, and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2 and min_count at least 1")
    counts, totals = frequent_phrases(docs, max_words, min_count)
    scored = join_aggregate(
        score_phrases(counts, max_words, subsumption_percent), totals, "lang"
    )
    return scored.select(
        "lang", "phrase", "n_words", "count", "left_count", "right_count", "n", "score"
    )


def score_phrases(
    counts: DataFrame, max_words: int = 4, subsumption_percent: int = 80
) -> DataFrame:
    """Score the multi-word phrases in `counts` (lang, phrase, n_words, count), which must include all sub-phrases.

    Each two-way split of a phrase has a `left_count`, a `right_count` and a Dice coefficient, in millionths and rounded
    down. `score` is the minimum over all splits, with ties going to the earliest. A phrase is dropped as a fragment if
    a longer phrase containing it has at least `subsumption_percent` of its count. Adding words never increases a count,
    so only one-word extensions need to be checked.
    """
    enriched = add_prefix_and_extension_counts(
        counts, max_words, backwards=False, parts="lefts", extension="followed"
    )
    enriched = add_prefix_and_extension_counts(
        enriched, max_words, backwards=True, parts="rights", extension="preceded"
    )

    def score_split(left: Column, index: Column) -> Column:
        right = F.element_at("rights", -index - 1)
        score = F.call_function(
            "div", _to_decimal("count") * (2 * MAX_SCORE), _to_decimal(left) + right
        )
        return F.struct(
            score.alias("score"),
            index,
            left.alias("left_count"),
            right.alias("right_count"),
        )

    is_fragment = (
        _to_decimal(F.greatest("followed", "preceded")) * 100
        >= _to_decimal("count") * subsumption_percent
    )
    return (
        enriched.filter((F.col("n_words") > 1) & ~is_fragment)
        .withColumn("weakest", F.array_min(F.transform("lefts", score_split)))
        .select(
            "lang",
            "phrase",
            "n_words",
            "count",
            "weakest.left_count",
            "weakest.right_count",
            "weakest.score",
        )
    )


def top_collocations(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top `n` per language by descending score and count, then phrase byte order, with a 1-based `rank`."""
    keyed = collocations.withColumns(
        {"weakness": -F.col("score"), "rarity": -F.col("count")}
    )
    ranked = prefix_sum(
        keyed, ["weakness", "rarity", "phrase"], F.lit(1), "n_better", by=["lang"]
    )
    return ranked.filter(F.col("n_better") < n).select(
        *collocations.columns, (F.col("n_better") + 1).alias("rank")
    )


def _to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products stay exact beyond 64 bits."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20, 0)")
