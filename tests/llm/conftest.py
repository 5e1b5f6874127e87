"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for (doc_id, text) DataFrames with extra columns that collide with internal column names."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return lambda rows: frame(
        schema, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
    )


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def stored_texts(tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }
