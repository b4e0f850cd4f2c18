"""Behaviour shared by all document operators: edge-case ids, column name collisions, empty input and query plans."""

import re

import pytest

from waybill.llm import corpus, queries
from waybill.llm.bag_minhash import near_duplicate_texts
from waybill.llm.licenses import scan_licenses
from waybill.llm.pieces import read_sentencepiece_model, check_round_trip
from waybill.llm.quality import fit_quality_model, score_quality
from waybill.llm.sanitization import sanitize
from waybill.llm.secret_scan import scan_secrets
from waybill.llm.spot_signatures import fingerprint, matching_documents
from waybill.llm.token_counts import count_tokens, read_merges
from waybill.sources.scratch import new_scratch_path

PIECE_MODEL = read_sentencepiece_model(corpus.tokenizer_path(corpus.PIECE_FILE))
MERGES = read_merges(corpus.tokenizer_path(corpus.BYTE_PAIR_FILE))
SCHEMA = "doc_id bigint, text string, source string"
# Each operator is keyed by the name of a column it adds.
OPERATORS = {
    "piece_ids": lambda docs: check_round_trip(docs, PIECE_MODEL, docs.columns),
    "license": scan_licenses,
    "score": lambda docs: score_quality(
        docs,
        fit_quality_model(docs, docs.selectExpr("doc_id", "1 quality")),
        docs.columns,
    ),
    "copies": corpus.standard_mix,
    "n_tokens": lambda docs: count_tokens(docs, MERGES, docs.columns),
    "secrets": lambda docs: scan_secrets(
        docs, new_scratch_path(docs.sparkSession, "ledger"), keep=docs.columns
    ),
    "spans": lambda docs: sanitize(docs, keep=docs.columns),
    "fingerprint": lambda docs: fingerprint(docs, keep=docs.columns),
}
INTERNAL_COLUMN_NAMES = [
    "_0",
    "_carried",
    "_salt",
    "row",
    "row_no",
    "holder",
    "draw",
    "terms",
    "rules",
    "label",
    "odd.name",
]


@pytest.mark.parametrize("added", OPERATORS)
def test_rows_and_extra_columns_pass_through(spark, added):
    # The email address is synthetic.
    rows = [
        (1, "to jo@mail.example", "a"),
        (1, "to jo@mail.example", "a"),
        (None, None, None),
        (-(2**63), "", ""),
    ]
    extra_columns = [
        f"'{name}' AS `{name}`" for name in [*INTERNAL_COLUMN_NAMES, added.upper()]
    ]
    extra_columns += [
        "named_struct('odd field', array(1, NULL)) AS nested",
        "NULL AS untyped",
    ]
    result_df = OPERATORS[added](
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", *extra_columns)
    )
    assert [name for name in result_df.columns if name.lower() == added] == [added]
    result_rows = result_df.collect()
    assert sorted((row.doc_id for row in result_rows), key=str) == sorted(
        (row[0] for row in rows), key=str
    )
    assert all(
        row[name] == name for row in result_rows for name in INTERNAL_COLUMN_NAMES
    )
    assert all(
        row[added] != added.upper() and row.nested["odd field"] == [1, None]
        for row in result_rows
    )


@pytest.mark.parametrize(
    "operator", [*OPERATORS.values(), near_duplicate_texts, matching_documents]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.document_licenses, queries.source_mix, queries.secret_findings]
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, small_feed, query
):
    plan = query(spark, small_feed)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
