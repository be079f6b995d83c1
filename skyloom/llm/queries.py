"""Queries that run each corpus operator with its production settings on a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.datasets import read_corpus_table, get_tokenizer_path
from skyloom.llm.jaccard import jaccard_components
from skyloom.llm.licenses import (
    generate_default_examples,
    scan_licenses,
    train_license_model,
)
from skyloom.llm.packing import tokenize_and_split, pack_pieces
from skyloom.llm.quality import build_references, evaluate_quality
from skyloom.llm.repeats import remove_byte_spans, find_repeats
from skyloom.llm.sentence_pieces import encode_pieces
from skyloom.llm.sharding import assign_shards
from skyloom.llm.top_k import quantize_vector, top_inner_products
from skyloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from skyloom.llm.urls import UrlRule, host_reputation, classify_urls, spam_label

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUERY_SAMPLE_INTERVAL = 50
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _is_holdout() -> Column:
    """Flag the roughly 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_corpus_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_holdout())
    return train_toxicity(read_corpus_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, prediction and flagged sentences."""
    scored_df = score_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        train_corpus_toxicity_model(spark, sf_dir),
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "offences"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's confirmed license families and the paragraphs classified as license notices."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return scan_licenses(
        docs, train_license_model(generate_default_examples(docs))
    ).select("doc_id", "licenses", "notices")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base counts, distances from the corpus's language references and quality filter result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return evaluate_quality(
        docs.select("doc_id", "text", "lang"), build_references(docs)
    ).drop("text", "lang")


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, using 16 shards balanced by byte size."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checksummed_df = docs.select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(checksummed_df, shards=16).select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(
        read_corpus_table(spark, sf_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its host's spam reputation."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    reputation = host_reputation(pages.withColumn("bad", spam_label()))
    return classify_urls(pages.select("page_id", "url"), reputation, URL_RULES).drop(
        "url"
    )


def embedding_top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for every 50th embedding, quantized in steps of 1/256."""
    corpus = read_corpus_table(spark, sf_dir, "embeddings").withColumn(
        "vector", quantize_vector("embedding", 256)
    )
    queries = corpus.filter(
        F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0
    ).withColumnRenamed("vec_id", "query_id")
    return top_inner_products(queries, corpus, k=5, skip_own_id=True)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_corpus_table(spark, sf_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER),
    )
    packed_df = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    components_df = jaccard_components(
        read_corpus_table(spark, sf_dir, "documents"), words=3, similarity=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "class_id")


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's spans of 50+ bytes duplicated from earlier documents, and hash the remaining bytes."""
    repeats_df = find_repeats(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text"),
        min_bytes=50,
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats_df.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(remove_byte_spans("text", "spans"), 256).alias("kept_sha256"),
    )
