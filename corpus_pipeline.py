"""Pipeline from raw documents to packed training tokens: quality filtering, line dedup, near-dedup and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `labels` tables.
Every stage except the last preserves the columns of `docs`, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.documents import tokenizer_path
from footfall.llm.line_dedup import drop_repeated_lines
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.quality import drop_low_quality
from footfall.llm.queries import BYTE_VOCABULARY, fit_quality_model, read_table
from footfall.llm.tokenizing import TextEncoder
from footfall.plans.lineage import (
    release_materialized,
    materialization_scope,
    materialize,
)
from footfall.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by the line-level quality model.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and update `n_chars`, dropping documents that become blank as a result.

    Null and blank texts pass through unchanged. Duplicate rows are all kept and get the same output text.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster linked by a SimHash Hamming distance of at most 3.

    Null and blank texts form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return their token ids as segments of cost-balanced 1,024-token sequences.

    A null or empty text produces only the end token. Duplicate rows are packed once per occurrence.
    """
    return pack_documents(docs, TextEncoder(tokenizer_path(BYTE_VOCABULARY)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


@materialization_scope()
def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(get_or_create_session("corpus-pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
