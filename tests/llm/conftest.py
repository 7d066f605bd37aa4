from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def documents(table) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: table(list(enumerate(texts)), "doc_id BIGINT, text STRING")
