import pytest


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes named DataFrames as Parquet tables in a new input directory."""

    def write_tables(**tables):
        input_dir = tmp_path_factory.mktemp("tables")
        for name, df in tables.items():
            df.write.parquet(str(input_dir / f"{name}.parquet"))
        return str(input_dir)

    return write_tables
