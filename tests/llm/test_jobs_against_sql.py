import duckdb
import pyarrow as pa
import pytest

from aislewise.llm import jobs, jobs_sql
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (jobs.archived_pages, "pages", jobs_sql.ARCHIVED_PAGES),
        (jobs.repeated_passage_report, "documents", jobs_sql.WORDS_LEFT_AFTER_REPEATS),
    ],
    ids=["archives", "repeated passages"],
)
def test_job_matches_reference_sql_with_duplicate_rows(
    spark, small_dir, folder_of, job, table, statement
):
    df = spark.read.parquet(f"{small_dir}/{table}.parquet")
    input_dir = folder_of(**{table: df.union(df.filter(f"{df.columns[0]} % 9 = 0"))})
    with duckdb.connect() as connection:
        connection.execute(
            f"create view {table} as from '{input_dir}/{table}.parquet/*.parquet'"
        )
        assert_same_table(
            job(spark, input_dir).toArrow(), pa.table(connection.sql(statement))
        )
