"""Corpus directory fixtures shared across test modules."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_EMBEDDINGS,
    EDGE_CASE_PAGES,
    write_corpus,
)


@pytest.fixture(scope="session")
def sample_corpus(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_PAGES,
        EDGE_CASE_EMBEDDINGS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
