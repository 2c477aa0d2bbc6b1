"""Fixtures for document and embedding datasets."""

import math

import pytest


@pytest.fixture(params=["medium_data", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty corpora.

    The edge cases are null, empty, duplicate and very long texts.
    """
    return request.getfixturevalue(request.param)
