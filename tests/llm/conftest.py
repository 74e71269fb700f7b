"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from starmill.llm.byte_bpe import ByteBpe
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def codec(tokenizer_dir):
    return ByteBpe.from_json(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Data directory with an edge-case ``documents`` table split across several files."""
    folder = tmp_path_factory.mktemp("odd-corpus")
    documents(spark, EDGE_CASE_DOCUMENTS).repartition(3).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)
