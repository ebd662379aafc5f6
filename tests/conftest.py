import os
from pathlib import Path

import duckdb
import pytest

from quayside.session import local_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, "quayside-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``tables_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for f in sorted(tables_dir.glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con
