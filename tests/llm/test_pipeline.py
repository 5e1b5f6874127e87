"""End-to-end pipeline tests: content removed by any stage must be absent from the packed tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.documents import tokenizer_path
from footfall.llm.queries import BYTE_VOCABULARY
from footfall.plans.lineage import materialize
from tests.llm.texts import CONFLICTING_COLUMN_NAMES


def test_filters_injected_documents_and_edge_case_rows(spark, tables, tmp_path):
    stored_docs, labels = (
        pq.read_table(f"{tables}/{name}.parquet") for name in ("documents", "labels")
    )
    texts = dict(
        zip(stored_docs["doc_id"].to_pylist(), stored_docs["text"].to_pylist())
    )
    quality = dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))
    words = " ".join(
        texts[doc_id] for doc_id, is_high_quality in quality.items() if is_high_quality
    ).split()
    first, second, third = (
        " ".join(np.random.default_rng(seed).choice(words, 80)) for seed in range(3)
    )
    # Synthetic data: a clean text, an exact duplicate, a rewrapped duplicate, a text with a duplicate line, spam and blanks.
    injected_texts = [
        f"{first}\n{second}",
        f"{first}\n{second}",
        f"{first} {second}",
        f"{second.lower()}\n{third}",
    ]
    injected_texts += ["buy " * 300, "", None]
    injected_texts.append(
        "\n".join(
            " ".join(line)
            for line in np.random.default_rng(3).choice(words, (2000, 80))
        )
    )
    rows = [
        {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(injected_texts)
    ]
    docs = pa.concat_tables(
        [
            stored_docs,
            pa.Table.from_pylist([*rows, rows[0], rows[0], {}], stored_docs.schema),
        ]
    )
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, [[name] * len(docs)])
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    token_ids = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY)).decode
    retained_texts = {
        doc_id - 10**6: decode(token_ids[doc_id][:-1])
        for doc_id in token_ids
        if doc_id >= 10**6
    }
    assert retained_texts == {0: injected_texts[0], 3: third, 7: injected_texts[7]}
    retention_rates = [
        np.mean([doc_id in token_ids for doc_id in quality if quality[doc_id] == label])
        for label in (0, 1)
    ]
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.8


def test_empty_input_preserves_schema_until_packing(spark, tables):
    docs_df = materialize(spark.read.parquet(f"{tables}/documents.parquet").limit(0))
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, tables))
    assert docs_df.isEmpty() and "sequence_id" in docs_df.columns
