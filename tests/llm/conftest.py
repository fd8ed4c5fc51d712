"""Fixtures for the corpus operators."""

import random

import pytest


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(autouse=True)
def planned_as_if_large(as_if_large):
    """Every test gets the shuffled joins that a large corpus would get."""
