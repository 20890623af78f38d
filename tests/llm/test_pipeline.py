"""Test each corpus pipeline stage on synthetic cases, and every job on empty inputs."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm import queries
from pricetrail.llm.tables import read_documents
from pricetrail.llm.token_store import TokenStore
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMA,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import to_sorted_rows
from tests.support.sessions import run_cases_concurrently

LANGUAGES = ("north", "south", "east")
BENCHMARK_TEXT = generate_text(800, 30)
CLEAN_ROWS = [
    (i, generate_text(i, 600, LANGUAGES[i % 3]), LANGUAGES[i % 3], f"site{i % 4}")
    for i in range(120)
]
NON_ALPHABETIC_ROW = (200, "1 2 3 ### 4 5", "north", "site0")
DUPLICATE_ROW = (201, CLEAN_ROWS[0][1].upper(), "north", "site1")
NEAR_DUPLICATE_ROW = (202, CLEAN_ROWS[3][1] + " dal", "north", "site1")
CONTAMINATED_ROW = (
    203,
    f"{generate_text(801, 90)} {BENCHMARK_TEXT} {generate_text(802, 90)}",
    "north",
    "site2",
)

JOBS = {
    job.__name__: job
    for job in (
        corpus_pipeline.run,
        queries.simhash_groups,
        queries.source_mix,
        queries.repeated_span_removal,
        queries.document_languages,
        queries.language_model_scores,
        queries.license_findings,
        queries.quality_scores,
        queries.benchmark_leaks,
        queries.token_output,
    )
}


def write_corpus(output_dir, doc_rows, benchmark_rows):
    schemas = {
        "documents": SCHEMA,
        "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    }
    for (name, schema), rows in zip(schemas.items(), (doc_rows, benchmark_rows, [])):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rows = [
        *CLEAN_ROWS,
        NON_ALPHABETIC_ROW,
        DUPLICATE_ROW,
        NEAR_DUPLICATE_ROW,
        CONTAMINATED_ROW,
        *EDGE_CASE_ROWS,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, [(1, BENCHMARK_TEXT), (2, None)]
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    stage_dfs = {"input": with_clashing_columns(read_documents(spark, corpus_dir))}
    for name, run_stage in corpus_pipeline.STAGES:
        stage_dfs[name] = stage_to_parquet(
            run_stage(spark, list(stage_dfs.values())[-1], corpus_dir), name
        )
    return stage_dfs


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    blank_rows = [(1, None, "north", "web"), (2, "", "north", None)]
    data_dirs = {
        n: write_corpus(
            tmp_path_factory.mktemp("blank"), blank_rows[:n], [(1, BENCHMARK_TEXT)][:n]
        )
        for n in (0, 2)
    }
    yield from run_cases_concurrently(
        request,
        lambda name, n_rows: JOBS[name](
            spark.newSession(), data_dirs[n_rows]
        ).collect(),
    )


def test_filter_stages_drop_expected_rows_and_keep_clean_documents(outputs):
    raw, language_filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in outputs.values()
    )

    assert {NON_ALPHABETIC_ROW[0], 9_001, 9_002, 9_003, 9_004} <= set(
        raw - language_filtered
    )
    assert {DUPLICATE_ROW[0], NEAR_DUPLICATE_ROW[0], 9_012, 2**63 - 1} <= set(
        language_filtered - deduplicated
    )
    assert set(deduplicated - decontaminated) == {CONTAMINATED_ROW[0]}
    assert all(decontaminated[row[0]] == 1 for row in CLEAN_ROWS)
    assert (
        set(mixed) < set(decontaminated)
        and mixed - decontaminated
        and tokenized == mixed
    )


def test_all_stages_except_last_preserve_schema(outputs):
    assert len({tuple(df.dtypes) for df in list(outputs.values())[:-1]}) == 1


def test_end_to_end_run_matches_staged_output_and_writes_token_store(
    spark, corpus_dir, outputs, tmp_path
):
    result = to_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "store"))
    )

    assert result == to_sorted_rows(outputs["token_output"])
    assert sum(TokenStore.open(tmp_path / "store").shard_tokens) == sum(
        row[2] for row in result
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("n_rows", [0, 2])
def test_jobs_handle_empty_tables_and_blank_documents(
    name, n_rows, empty_runs, request
):
    assert len(empty_runs[request.node.name].result()) == (
        0 if name == "run" else n_rows
    )
