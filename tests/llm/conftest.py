"""Fixtures for the corpus operators."""

import os

import pytest


@pytest.fixture(scope="session")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
