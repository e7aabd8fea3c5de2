"""Predefined jobs over the tables in a data directory, each with its production settings.

``documents.parquet`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``benchmark.parquet`` has the ``item_id`` and ``text`` of test items that must not be trained on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sheetpress.llm.decontamination import find_leaks, flag_leaks
from sheetpress.llm.jaccard import jaccard_components
from sheetpress.llm.language_id import identify_languages, train_tagger
from sheetpress.llm.language_model import score_documents, train_language_model
from sheetpress.llm.licences import scan_licences
from sheetpress.llm.line_dedup import remove_repeated_lines
from sheetpress.llm.pieces import encode_pieces
from sheetpress.llm.quality import score_quality, train_quality_model
from sheetpress.llm.token_files import read_token_files, write_token_files
from sheetpress.llm.training import in_fold
from sheetpress.storage import work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str = "") -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def stored_token_ids(
    spark: SparkSession, data_dir: str, work_dir: str = "", tokenizer_dir: str = ""
) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = work_folder(spark, work_dir)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_path, END_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 25% of their words."""
    docs = read_documents(spark, data_dir)
    return flag_leaks(docs, find_leaks(docs, read_benchmark(spark, data_dir)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding one of seven folds out of training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    model = train_language_model(docs.filter("NOT held_out"))
    return score_documents(docs, model, keep=["doc_id", "held_out"])


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document.

    ``base_labels`` lists licences mentioned by name, and ``labels`` also includes quoted notices.
    ``score`` is the highest notice coverage, or 0.5 if a licence is only mentioned.
    """

    def join_labels_sql(labels_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

    return scan_licences(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.first_word) AS first_word",
        "array_max(mentions.first_word) AS last_word",
        f"{join_labels_sql('mentions.label')} AS base_labels",
        f"{join_labels_sql('concat(mentions.label, notices.label)')} AS labels",
        "nvl(array_max(notices.coverage), if(size(mentions) > 0, 0.5D, 0D)) AS score",
        "notices",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on heuristic votes over the same corpus."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).withColumnRenamed(
        "is_good", "keep"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 4-word shingles have Jaccard similarity >= 0.85."""
    return jaccard_components(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    tagger = train_tagger(docs.filter("NOT held_out"))
    return identify_languages(docs, tagger, keep=["doc_id", "held_out"])


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(read_documents(spark, data_dir), model_path)
