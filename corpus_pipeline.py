"""Turn raw documents into packed training sequences in five stages, materializing each before the next.

Every stage returns empty output for empty input and never truncates long texts. All but the last
preserve their input columns, regardless of name, including any null values in them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.llm.datasets import read_corpus_table, get_tokenizer_path
from skyloom.llm.frames import nest_row, unnest_row
from skyloom.llm.jaccard import jaccard_components
from skyloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from skyloom.llm.quality import build_references, evaluate_quality
from skyloom.llm.queries import PACKING_TOKENIZER, train_corpus_toxicity_model
from skyloom.llm.repeats import find_repeats, remove_text_spans
from skyloom.llm.toxicity import score_toxicity
from skyloom.session import get_session
from skyloom.sources.scratch import scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or have null or empty text. Identical rows get the same result."""
    return unnest_row(
        evaluate_quality(
            nest_row(docs, text="text", lang="lang"), build_references(docs)
        ).filter("kept"),
        [],
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Texts without words are kept."""
    scored_df = score_toxicity(
        nest_row(docs, text="text"), train_corpus_toxicity_model(spark, sf_dir)
    )
    return unnest_row(scored_df.filter("predicted = 0"), [])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per connected component, linking at Jaccard similarity >= 0.8 on five-word shingles.

    Rows with a null id or no words belong to no component. Rows sharing an id are kept or dropped
    together, and the result is deduplicated on id and text.
    """
    duplicate_ids_df = (
        jaccard_components(docs, words=5, similarity=0.8)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    retained_df = nest_row(docs, doc_id="doc_id", text_hash=F.xxhash64("text")).join(
        duplicate_ids_df, "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    )
    return unnest_row(retained_df.withColumn("turn", row_number).filter("turn = 1"), [])


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur under a lower ``doc_id``, and update ``n_chars``.

    A document is dropped if the removal leaves only whitespace. Null, empty and duplicate rows are unchanged.
    """
    with_spans_df = find_repeats(
        nest_row(docs, doc_id="doc_id", text="text"), min_bytes=50
    )
    cleaned_df = with_spans_df.withColumn("text", remove_text_spans("text", "spans"))
    is_unchanged = F.size("spans") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    retained_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return unnest_row(retained_df.withColumn("row", updated_row), [])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their token ``ids`` and their positions in 1024-token sequences.

    A null or empty text becomes a single end-of-text token. Duplicate rows are each packed.
    """
    return pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into padded training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
