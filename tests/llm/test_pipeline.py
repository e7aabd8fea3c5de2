"""Tests that each pipeline stage removes only the intended rows and lines."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sheetpress.llm import queries
from sheetpress.storage import stage_as_parquet
from tests.llm.corpus import collect_by_id, apply_random_edits, random_words
from tests.support.tables import assert_rows_equal


def write_tables(data_dir, rows, benchmark_texts):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            [None if i % 3 else "en" for i in range(len(rows))], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
    }
    for colliding_name in (
        "score",
        "document",
        "component_id",
        "n_removed",
        "row_key",
        "ids",
        "a.b",
    ):
        columns[colliding_name] = pa.array(["extra"] * len(rows), pa.string())
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, "string"),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)

    def make_line(n_words=30):
        return " ".join(random_words(rng, n_words))

    passage = "\n".join([make_line(), make_line(), make_line()])
    benchmark_text = make_line()
    unique_line = make_line()
    original = make_line(300)
    texts = {
        1: passage,
        2: None,
        3: "12 34 !",
        4: passage,
        5: f"{unique_line}\n{passage}",
        6: original,
        7: " ".join(apply_random_edits(rng, original.split(), 2)),
        8: f"{make_line()} {benchmark_text.upper()} {make_line()}",
        9: make_line(60_000),
        None: make_line(),
    }
    data_dir = write_tables(
        tmp_path, [*texts.items(), (9, texts[9])], [benchmark_text, None]
    )
    docs_df = queries.read_documents(spark, data_dir)
    schema = docs_df.schema
    remaining_ids = [*texts, 9]

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[2, 3], [4], [7, 9], [8]]
    ):
        docs_df = stage_as_parquet(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.schema == schema
        assert_rows_equal(
            docs_df.select("doc_id", "score"),
            [(doc_id, "extra") for doc_id in remaining_ids],
        )
    assert (
        collect_by_id(docs_df)[5]["text"],
        collect_by_id(docs_df)[5]["n_chars"],
    ) == (unique_line, len(unique_line))

    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (i, tokenizer.encode((texts | {5: unique_line})[i]), True)
        for i in remaining_ids
    ]
    assert_rows_equal(corpus_pipeline.run(spark, data_dir).drop("n_tokens"), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_tables(tmp_path, [], [])), [])
