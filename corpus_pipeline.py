"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of ``docs``.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress.llm.decontamination import find_leaks, drop_contaminated_docs
from sheetpress.llm.jaccard import jaccard_components, deduplicate_by_component
from sheetpress.llm.language_id import UNDETERMINED, identify_languages, train_tagger
from sheetpress.llm.line_dedup import remove_repeated_lines
from sheetpress.llm.pieces import encode_pieces
from sheetpress.llm.queries import (
    PIECE_MODEL,
    read_benchmark,
    read_documents,
    get_tokenizer_path,
)
from sheetpress.session import build_session
from sheetpress.storage import stage_as_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mainly in one known language.

    The tagger is trained on rows with a ``lang`` label, then classifies every row by its text.
    """
    tagged_df = identify_languages(
        _pack_document_struct(docs), train_tagger(docs), keep=["document"]
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return tagged_df.filter(is_known).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, recompute ``n_chars``, and drop documents this empties."""
    deduped_df = remove_repeated_lines(
        _pack_document_struct(docs, without="text"), keep=["document"]
    )
    filtered_df = deduped_df.filter(r"n_removed = 0 OR text RLIKE '\\S'").select(
        "document.*", "text"
    )
    return filtered_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return deduplicate_by_component(
        docs, jaccard_components(docs, shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near-exact copy of a benchmark item."""
    return drop_contaminated_docs(docs, find_leaks(docs, read_benchmark(spark, sf_dir)))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip check."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_document_struct(docs: DataFrame, without: str = "") -> DataFrame:
    """Nest the input columns in a ``document`` struct so output columns cannot overwrite them."""
    columns = f"* EXCEPT ({without})" if without else "*"
    return docs.selectExpr("doc_id", "text", f"struct({columns}) AS document")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
