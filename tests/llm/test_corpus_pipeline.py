"""End-to-end tests of the five pipeline stages, with one test case per stage. The token is fake."""

from __future__ import annotations

import corpus_pipeline
from studytrail.llm.secret_scan import MASK
from studytrail.session import materialize
from tests.llm.corpus import documents, edge_case_rows, random_text, write_corpus
from tests.support import assert_rows_equal

TOKEN = "5be17c09a4d83f62e7b1c05d94a3f8e62c7d10b9"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    item = random_text(90, 30)
    original = random_text(1, 200)
    bodies = [
        random_text(0, 50),
        original,
        original,
        f"{original} more",
        f"{random_text(4, 50)} {item}",
    ]
    bodies += [f'{random_text(5, 50)} token = "{TOKEN}"', "too short"]
    rows = [(n, f"Welcome to our site\n{body}") for n, body in enumerate(bodies)]
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, [(1, item)]))
    expected = [(0, bodies[0]), (1, original), (5, bodies[5].replace(TOKEN, MASK))]
    assert_rows_equal(encoded_df.select("doc_id", "decoded"), expected)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [(1, "one")])
    docs_df = documents(spark, edge_case_rows())
    *filters, (_, encode) = corpus_pipeline.STAGES
    results = [materialize(stage(spark, docs_df, data_dir)) for _, stage in filters]
    assert all(df.dtypes == docs_df.dtypes for df in results)
    n_rows = len(edge_case_rows())
    assert [df.count() for df in results] == [5, n_rows - 1, n_rows - 1, n_rows]
    assert encode(spark, docs_df, data_dir).count() == n_rows


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
