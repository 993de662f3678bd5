"""Fixtures that provide the synthetic corpus as in-memory rows and as Parquet tables."""

import pytest

from tests.llm.corpus import make_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus() -> dict[str, list[dict]]:
    return make_corpus()


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, corpus) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus)


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"), {})
