"""Test the corpus queries against the sample corpus."""

import hashlib
import zlib

import duckdb
import pytest

from tests.llm.corpora import get_executed_plan
from tests.support import assert_rows_equal, get_data_dir, rows
from tillhouse.llm import queries, recipe, statements

DATA_DIR = get_data_dir("sf0.01")


def texts(spark):
    return {
        doc_id: text.encode()
        for doc_id, text in rows(
            recipe.read(spark, DATA_DIR, "documents"), "doc_id", "text"
        )
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["urls", "vectors", "contamination"],
)
def test_query_matches_reference_sql(spark, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{DATA_DIR}/{name}.parquet").create_view(name)
    result_df = query(spark, DATA_DIR)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def test_quality_model_generalizes_to_holdout_set(spark):
    scores = (
        queries.quality_scores(spark, DATA_DIR)
        .join(recipe.read(spark, DATA_DIR, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in scores if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_shard_metadata_matches_documents(spark):
    result_df = queries.document_shards(spark, DATA_DIR)
    texts_by_id = texts(spark)
    assert "Python" not in get_executed_plan(result_df)
    results = result_df.collect()
    assert len(results) == len(texts_by_id) and {row.shard for row in results} == set(
        range(40)
    )
    for row in results:
        assert (row.size, row.text_crc32) == (
            len(texts_by_id[row.doc_id]) + 16,
            zlib.crc32(texts_by_id[row.doc_id]),
        )
        assert row.law == "key" and row.grown_shard in (row.shard, 40)


def test_digests_of_unchanged_and_fully_removed_texts(spark):
    texts_by_id = texts(spark)
    results = queries.repeated_passages(spark, DATA_DIR).collect()
    unchanged = [row for row in results if not row.n_spans]
    fully_removed = [row for row in results if row.n_removed == row.n_bytes]
    assert unchanged and all(
        row.kept_sha256 == hashlib.sha256(texts_by_id[row.doc_id]).hexdigest()
        for row in unchanged
    )
    assert {(row.n_spans, row.kept_sha256) for row in fully_removed} == {
        (1, hashlib.sha256().hexdigest())
    }


def test_pii_counts_and_digest_match_spans(spark):
    results = queries.personal_data(spark, DATA_DIR).collect()
    for row in results:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("email:", "ip:", "card:", "phone:"))
        ]
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
    assert any(row.n_email for row in results) and any(
        "secret:" in row.spans for row in results
    )
