"""Test resuming a multi-stage pipeline after a failure. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.support import arrow_table, assert_same_rows
from tickloom.llm.stages import run_stages


def with_texts(spark, docs, data_dir):
    return docs.filter("text IS NOT NULL")


def distinct(spark, docs, data_dir):
    return docs.distinct()


def failing(spark, docs, data_dir):
    return docs.selectExpr(
        "doc_id", "IF(doc_id = 904, raise_error('outage'), text) AS text"
    )


@pytest.fixture
def store(tmp_path):
    return lambda rows: pq.write_table(
        arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "docs.parquet"
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(second_stage):
        docs = spark.read.parquet(str(tmp_path / "docs.parquet"))
        stages = [("texts", with_texts), ("distinct", second_stage)]
        return run_stages(stages, docs, str(tmp_path), str(tmp_path / "output"))

    return run_pipeline


def test_rerun_resumes_after_last_completed_stage(spark, store, run):
    store(EDGE_CASE_ROWS)
    with pytest.raises(Exception, match="outage"):
        run(failing)
    results = run(distinct)
    assert [result[2:] for result in results] == [(9, 8, True), (8, 7, False)]
    expected = list({row for row in EDGE_CASE_ROWS if row[1] is not None})
    assert_same_rows(spark.read.parquet(results[-1].path), expected)
    assert run(failing) == [result._replace(is_reused=True) for result in results]


def test_changed_input_reruns_all_stages(store, run):
    for rows in ([], [(1, "one")], [(1, "one"), (2, "two")]):
        store(rows)
        assert [result[2:] for result in run(distinct)] == [
            (len(rows), len(rows), False)
        ] * 2
