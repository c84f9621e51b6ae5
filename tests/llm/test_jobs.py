"""Test corpus jobs on typical, malformed and empty tables, comparing exact jobs with reference SQL."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinrank.cli import find_jobs
from spinrank.llm import jobs, jobs_sql
from tests.llm.corpora import collect_row_counts, write_corpus

REFERENCE_SQL_BY_JOB = {
    jobs.common_line_report: jobs_sql.COMMON_LINES_DROPPED,
    jobs.repeated_string_report: jobs_sql.REPEATED_STRINGS_REMOVED,
    jobs.quality_report: jobs_sql.QUALITY_VERDICTS,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.archive_round_trip: jobs_sql.ARCHIVED_PAGES,
}
parametrize_exact_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def assert_matches_sql(spark, job, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(REFERENCE_SQL_BY_JOB[job])
        result = job(spark, data_dir)
        assert result.columns == expected.columns
        assert collect_row_counts(result) == Counter(expected.fetchall())


@parametrize_exact_jobs
def test_matches_sql_on_typical_tables(spark, small_dir, job):
    assert_matches_sql(spark, job, small_dir)


@pytest.mark.parametrize("name", find_jobs([jobs]))
def test_empty_tables_give_empty_results(spark, empty_corpus, name):
    assert getattr(jobs, name)(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", find_jobs([jobs]))
def test_handles_invalid_utf8(spark, tmp_path, name):
    # The text is deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"caf\xe9 \xff\xfe " * 30 + b"\x80" * 900 + b"\xe2"]).view(
        pa.string()
    )
    data_dir = write_corpus(
        tmp_path, [(1, "", "en", "web", 0)], [(1, "u", "")], [(1, "")]
    )
    for table_name, column in (
        ("documents", "text"),
        ("pages", "html"),
        ("benchmark", "text"),
    ):
        table = pq.read_table(path := tmp_path / f"{table_name}.parquet")
        pq.write_table(
            table.set_column(table.column_names.index(column), column, invalid_utf8),
            path,
        )
    assert len(getattr(jobs, name)(spark, data_dir).collect()) == 1
