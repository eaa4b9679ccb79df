"""Fixtures for the corpus operators."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import changeloom
from tests.builders import get_sample_dir


@pytest.fixture(scope="session", autouse=True)
def library_on_workers(spark: SparkSession) -> None:
    """Make the library importable on Python workers regardless of the working directory."""
    spark.sparkContext.environment["PYTHONPATH"] = str(
        Path(changeloom.__file__).parents[1]
    )


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory of 1,000 sample documents with their labels and embeddings."""
    return get_sample_dir("sf0.01")
