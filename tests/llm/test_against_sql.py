"""Check that corpus jobs with a SQL equivalent return the same rows as that query in DuckDB."""

import duckdb
import pytest

from curbcast.llm import jobs, jobs_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, sample_texts
from tests.support import assert_same_rows, write_parquet


@pytest.mark.parametrize("job", [jobs.group_near_duplicates, jobs.judge_documents])
def test_job_matches_reference_sql(spark, small_data, tmp_path, job):
    table_path = tmp_path / "documents.parquet"
    texts = [*EDGE_CASE_TEXTS, *sample_texts(spark, small_data)]
    write_parquet(table_path, enumerate(texts), "doc_id BIGINT, text STRING")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{table_path}'")
        expected = connection.sql(
            getattr(jobs_sql, job.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(job(spark, str(tmp_path)), expected)
