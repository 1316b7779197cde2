"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from shoptide.session import materialize, get_shared_folder
from shoptide.sources.files import Folder
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import write_parquet

FOOTER = "Kemo tari nasu lope diva tamo."
CLEAN_DOCS = [
    (n, f"{generate_prose(n)}\n{FOOTER}", "aa", f"src{n % 4 // 3}")
    for n in range(100, 260)
]
JUNK_DOCS = [(seed, generate_junk_text(seed), "aa", "src0") for seed in range(300, 340)]
SINGLE_LINE_TEXT = generate_prose(9, 3000).replace("\n", " ")
NEAR_DUPLICATE_DOCS = [
    (400, SINGLE_LINE_TEXT, "aa", "src1"),
    (401, SINGLE_LINE_TEXT + " Ta.", "aa", "src1"),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2] + NEAR_DUPLICATE_DOCS] + [
        (row[0], 0) for row in JUNK_DOCS[:24]
    ]
    write_parquet(tmp_path / "labels.parquet", "doc_id bigint, quality int", labels)
    write_parquet(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [])
    return str(tmp_path)


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, data_dir):
    docs, results = (
        create_documents_df(spark, CLEAN_DOCS + JUNK_DOCS + NEAR_DUPLICATE_DOCS),
        [],
    )
    for _, stage in PIPELINE_STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        input_df = with_conflicting_columns(
            docs.union(create_documents_df(spark, EDGE_CASE_ROWS)).coalesce(2)
        )
        docs = materialize(stage(spark, input_df, data_dir)).filter(
            "doc_id BETWEEN 100 AND 999"
        )
        results.append({row.doc_id: row for row in docs.collect()})
    filtered, line_deduped, doc_deduped, mixed, encoded = results

    assert (
        set(filtered)
        == {row[0] for row in CLEAN_DOCS + NEAR_DUPLICATE_DOCS}
        == set(line_deduped)
    )
    assert [doc_id for doc_id, row in line_deduped.items() if FOOTER in row.text] == [
        100
    ]
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert set(line_deduped) - set(doc_deduped) == {401}
    assert set(mixed) < set(doc_deduped) and len(mixed) > 40
    assert set(encoded) == set(mixed)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in encoded.values()
    )


def test_handles_empty_corpus_and_cleans_up_intermediate_data(spark, data_dir):
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_count = len(shared_folder.names())
    result_df = corpus_pipeline.run(spark, data_dir)
    assert len(shared_folder.names()) == initial_count + 1
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "round_trip",
    ]
    assert result_df.count() == 0
