"""End-to-end pipeline tests on a synthetic corpus with bad rows injected for each filter stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import to_multiset, collect_row_counts
from touchline.llm.bpe import decode_documents, load_tokenizer
from touchline.sources.tables import table_path

CLEAN_ROWS = [(n, generate_text(n, 120)) for n in range(10, 70)]
BENCHMARK_TEXT = generate_text(999, 30)
BAD_ROWS_BY_STAGE = {
    "toxicity": [
        (100 + n, f"{generate_text(100 + n, 60)} zzorg grumph") for n in range(20)
    ],
    "exact_dedup": [(1, CLEAN_ROWS[0][1].replace(" ", "", 3))],
    "jaccard_join": [
        (200, CLEAN_ROWS[1][1] + " more"),
        (201, CLEAN_ROWS[1][1].upper()),
    ],
    "decontamination": [(300, f"{generate_text(300, 100)} {BENCHMARK_TEXT}")],
}
EDGE_CASE_DUPLICATES = [(-1, None), (-2, ""), (None, None), edge_case_rows()[7]]


def write_tables(spark, folder, rows) -> str:
    labels = [(n, 1, int(n >= 100)) for n in range(30, 115)]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return str(folder)


@pytest.fixture
def planted_dir(spark, tmp_path):
    return write_tables(
        spark, tmp_path, sum(BAD_ROWS_BY_STAGE.values(), CLEAN_ROWS + edge_case_rows())
    )


def test_each_stage_drops_only_its_expected_rows(spark, planted_dir):
    docs_df = spark.read.parquet(table_path(planted_dir, "documents"))
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, planted_dir).write.parquet(f"{planted_dir}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{planted_dir}/{name}")
        assert docs_df.schema == input_df.schema and not collect_row_counts(
            docs_df
        ) - collect_row_counts(input_df)
        dropped = to_multiset(
            row[:2]
            for row in (
                collect_row_counts(input_df) - collect_row_counts(docs_df)
            ).elements()
        )
        assert dropped == to_multiset(
            BAD_ROWS_BY_STAGE[name] + EDGE_CASE_DUPLICATES * (name == "exact_dedup")
        )
    decoded_df = decode_documents(
        tokenize(spark, docs_df, planted_dir), load_tokenizer(spark)
    )
    assert collect_row_counts(decoded_df) == collect_row_counts(
        docs_df.select("doc_id", "text")
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert tokens_df.collect() == []
