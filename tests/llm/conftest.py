"""Shared corpus and tokenizer fixtures for the LLM operator tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from hoplake.llm.bpe import Tokenizer
from hoplake.llm.queries import RANK_FILE
from tests.llm.corpora import create_documents_df, make_edge_case_documents


@pytest.fixture(params=["odd", "empty"])
def rows(request) -> list[dict]:
    """Document rows, parametrized over the edge-case corpus and an empty corpus."""
    return make_edge_case_documents() if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows) -> DataFrame:
    return create_documents_df(spark, rows)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder with rank files")
    return Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
