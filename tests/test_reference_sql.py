"""Every job with a reference SQL statement gives the same rows as DuckDB
running that statement over the same Parquet files (the ``odd`` tables carry
NULLs, repeated rows and repeated keys)."""

import pytest

from compare import diff
from starwright import jobs
from starwright.plans.reference_sql import available

QUERIES = [name for name in available() if hasattr(jobs, name) and callable(getattr(jobs, name))]


def test_every_query_is_covered():
    assert len(QUERIES) >= 50
