"""End-to-end pipeline tests on synthetic documents, with one targeted case per stage."""

import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_words
from tests.llm.test_quality import make_corrupted_text, make_clean_text
from tests.support import append_parquet_file, make_arrow_table, collect_sorted_rows
from tonemill.llm.queries import WORD_TOKENIZER, read, tokenizer_path
from tonemill.llm.tables import materialize

BANNER = " ".join(random_words(6, -1))


def write_tables(data_dir, doc_rows, trusted_ids):
    table = make_arrow_table(
        "doc_id long, text string, n_chars long",
        [(i, text, len(text or "")) for i, text in doc_rows],
    )
    for column_name in ("row", "row_key", "n_dropped", "kept"):
        table = table.append_column(column_name, pa.repeat("mine", len(doc_rows)))
    append_parquet_file(data_dir, "documents", table)
    append_parquet_file(data_dir, "labels", [(doc_id, 1) for doc_id in trusted_ids])
    append_parquet_file(
        data_dir,
        "benchmark",
        make_arrow_table("item_id long, text string", [(1, make_clean_text(20))]),
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {i: make_clean_text(i) for i in range(200)} | {
        i: make_corrupted_text(i) for i in range(300, 360)
    }
    texts |= {i: f"{BANNER}\n{make_clean_text(i)}" for i in range(10, 15)} | {
        200: make_clean_text(1) + " Again."
    }
    texts |= {i: None if i % 2 else "" for i in range(210, 230)}
    texts[3] = " ".join(random_words(100_000, 3)).capitalize() + "."
    data_dir = write_tables(
        tmp_path,
        [*texts.items(), (2, texts[2]), (None, make_clean_text(999))],
        range(230),
    )

    docs_df = read(spark, data_dir, "documents")
    expected_dtypes = read(spark, data_dir, "documents").dtypes
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        stage_outputs.append(
            collect_sorted_rows(docs_df, "doc_id", "text", "n_chars", "n_dropped")
        )
    quality_filtered_ids = [None, 0, 1, 2, *range(2, 201), *range(210, 230)]
    deduplicated_ids = [None, *range(200), *range(210, 230)]
    assert [[row[0] for row in rows] for rows in stage_outputs] == [
        quality_filtered_ids,
        quality_filtered_ids,
        deduplicated_ids,
        [i for i in deduplicated_ids if i != 20],
    ]
    assert [row[0] for row in stage_outputs[1] if BANNER in (row[1] or "")] == [14]
    assert all(row[2:] == (len(row[1] or ""), "mine") for row in stage_outputs[-1])

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    encoded_rows = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "doc_id", "input_ids"
    )
    assert encoded_rows == [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in stage_outputs[-1]
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_tables(tmp_path, [], [])))
        == []
    )
