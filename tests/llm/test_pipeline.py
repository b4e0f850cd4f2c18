import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS
from waybill.llm import queries
from waybill.llm.corpus import DOCUMENT_COLUMNS, read_table
from waybill.llm.identifiers import find_identifiers
from waybill.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, medium_feed):
    dfs = [read_table(spark, medium_feed, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        assert (
            dfs[-1].dtypes == dfs[0].dtypes
            and tuple(dfs[-1].columns) == DOCUMENT_COLUMNS
        )
        dfs.append(materialize(stage(spark, dfs[-1], medium_feed), name))
    raw, filtered, deduplicated, masked = (
        {row.doc_id: row for row in df.collect()} for df in dfs[:4]
    )
    mixed = dfs[4].collect()
    encoded = dfs[5].collect()

    labels = pq.read_table(f"{medium_feed}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in filtered) == label["quality"] for label in labels
    ) >= 0.97 * len(labels)
    assert deduplicated.items() < filtered.items() < raw.items()
    assert (
        len({row.text for row in deduplicated.values()})
        == len(deduplicated)
        < len({row.text for row in filtered.values()})
    )

    assert masked.keys() == deduplicated.keys() and masked != deduplicated
    for doc_id, row in masked.items():
        assert not find_identifiers(row.text) and row.n_chars == len(row.text)
        assert (row != deduplicated[doc_id]) == bool(
            find_identifiers(deduplicated[doc_id].text)
        )

    assert all(row == masked[row.doc_id] for row in mixed)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (masked.values(), mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.06)
    assert Counter(row.doc_id for row in encoded if row.round_trips) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.secret_findings])
def test_results_are_unchanged_with_broadcast_disabled(
    spark, small_feed, monkeypatch, query
):
    expected = sorted(query(spark, small_feed).collect())
    monkeypatch.setattr("waybill.operators.lookup.MAX_BROADCAST_BYTES", -1)
    assert sorted(query(spark, small_feed).collect()) == expected


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, texts):
    rows = [
        (i or None, text, None, [None, "a"][i % 2], None)
        for i, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows + rows[1:], DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 score", "2 kept", "3 spans", "4 size"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    encoded = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "round_trips")
        .collect()
    )
    assert bool(encoded) == bool(texts) and all(row.round_trips for row in encoded)
    copy_counts = Counter(row.doc_id for row in encoded)
    assert max(copy_counts.values(), default=0) <= 2 and not copy_counts.keys() & {
        2,
        3,
        6,
    }


def test_runs_without_library_installed_on_executors(small_feed, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from waybill.llm import queries
from waybill.session import build_session
spark = build_session(overrides={{"spark.master": "local[2]"}})
assert queries.piece_round_trip(spark, {small_feed!r}).where("round_trips").count() > 0
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
