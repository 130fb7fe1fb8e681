import pyarrow.parquet as pq
import pytest


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes DataFrames as Parquet tables in a temporary input directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")
