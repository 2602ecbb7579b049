"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from panelcast.llm.recipe import TOKENIZER_FILE
from panelcast.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def docs_of(table):
    """Return a DataFrame factory taking ``(doc_id, text)`` pairs or texts, which are numbered."""

    def create_docs_df(texts):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(texts)
        ]
        return table(rows, "doc_id long, text string")

    return create_docs_df


@pytest.fixture(scope="session")
def small_documents(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def vocabulary():
    return tokenizer_path(TOKENIZER_FILE)
