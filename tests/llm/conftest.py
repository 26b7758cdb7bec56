from __future__ import annotations

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return corpus.generate_mixed_texts(seed=1)


@pytest.fixture(scope="session")
def mixed_corpus(
    tmp_path_factory: pytest.TempPathFactory, texts: list[str | None]
) -> str:
    """Write ``texts`` as a corpus with null labels and return its directory."""
    return corpus.write_corpus(
        tmp_path_factory.mktemp("mixed"), [(text, None) for text in texts]
    )


@pytest.fixture(scope="session")
def rated() -> list[tuple[str, int]]:
    return corpus.generate_rated_texts(seed=2, count=400)


@pytest.fixture(scope="session")
def rated_corpus(
    tmp_path_factory: pytest.TempPathFactory, rated: list[tuple[str, int]]
) -> str:
    """Write ``rated`` as a labelled corpus and return its directory."""
    return corpus.write_corpus(tmp_path_factory.mktemp("rated"), rated)
