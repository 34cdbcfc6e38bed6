"""Shared fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronlens.llm.pii import train_tagger
from patronlens.llm.pii_examples import generate_synthetic_examples
from patronlens.llm.queries import documents


@pytest.fixture(scope="session")
def tagger(spark, sample_dir):
    return train_tagger(generate_synthetic_examples(documents(spark, sample_dir)))
