"""Run the search jobs with default settings on a directory of input datasets, writing to scratch space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators.compression import compress_vectors, search_compressed
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.embedding import embed_texts
from skyloom.operators.encoders import SentenceModelEncoder, trigram_encoder
from skyloom.operators.index import (
    VectorIndex,
    append_to_index,
    approx_nearest_k,
    build_vector_index,
)
from skyloom.operators.nearest import radius_join
from skyloom.operators.vectors import filter_valid_vectors
from skyloom.plans.search import neighbours, requests, storage, word_model, words
from skyloom.sources.datasets import read_dataset, split_at_timestamp
from skyloom.sources.exports import read_entries, write_entries
from skyloom.sources.records import list_source
from skyloom.sources.scratch import materialize, scratch_path
from skyloom.sources.tables import COMMIT, Table

SEARCH_RADIUS = 0.6


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "corpus_texts")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "search_requests")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "word_vectors")


def _read_vectors_without_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vectors(spark, data_dir).drop("encoded_at")


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "query_vectors")


def _new_scratch_table(spark: SparkSession, name: str) -> Table:
    return Table(spark, scratch_path(spark), name)


def word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed and store the corpus, and return the three texts closest to 'star'."""
    return words.search_words(_read_corpus(spark, data_dir), scratch_path(spark))


def word_search_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three texts semantically closest to 'star'; requires the optional sentence model."""
    return words.search_words(
        _read_corpus(spark, data_dir),
        scratch_path(spark),
        encoder=SentenceModelEncoder(),
    )


def word_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest matches for each request within its own word list."""
    return requests.answer_requests(
        _read_requests(spark, data_dir), _new_scratch_table(spark, "request_matches")
    ).read()


def word_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus, and search it for every query word in the requests."""
    queries = words.embed_words(_read_requests(spark, data_dir), "word_of_interest")
    index = words.index_corpus(
        _read_corpus(spark, data_dir), scratch_path(spark), examples=queries
    )
    return index.search(queries, "word_of_interest")


def word_index_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the corpus into an empty index in two batches, searching for every query word after each batch."""
    path, matches = scratch_path(spark), []
    words.create_text_index(spark, path)
    queries = words.embed_words(_read_requests(spark, data_dir), "word_of_interest")
    for load_no, texts in enumerate(
        split_at_timestamp(_read_corpus(spark, data_dir), "added_at"), start=1
    ):
        batch_matches = words.insert_texts(texts, path, examples=queries).search(
            queries, "word_of_interest"
        )
        matches.append(
            materialize(batch_matches.selectExpr(f"{load_no} AS load_no", "*"))
        )
    return reduce(DataFrame.unionByName, matches)


def word_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's word list into rows, preserving order and duplicates."""
    return list_source(
        _read_requests(spark, data_dir).select("request_id", "list_of_words"),
        "list_of_words",
    )


def word_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the requests' word lists, and read the stored model back."""
    return word_model.train_word_model(
        _read_requests(spark, data_dir), _new_scratch_table(spark, "word_model")
    ).read()


def word_search_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word model and answer requests with it, falling back to trigrams for out-of-vocabulary words."""
    model = word_model.train_word_model(
        _read_requests(spark, data_dir), _new_scratch_table(spark, "word_model")
    )
    encoders = {
        "learned": word_model.word_model_encoder(model),
        "trigram": trigram_encoder,
    }
    return requests.answer_with_fallback(
        _read_requests(spark, data_dir), model.companion("matches"), encoders
    ).read()


def search_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the query word and word list of every request."""
    return requests.validate_requests(_read_requests(spark, data_dir))


def search_frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty most frequent query words."""
    return requests.find_frequent_words(_read_requests(spark, data_dir))


def corpus_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every text in the corpus."""
    return embed_texts(ensure_parallelism(_read_corpus(spark, data_dir))).select(
        "text_id", "vec"
    )


def corpus_add_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed and store words from the requests' word lists that are missing from the corpus."""
    table = _new_scratch_table(spark, "added_words")
    return storage.add_listed_words(
        _read_requests(spark, data_dir), _read_corpus(spark, data_dir), table
    ).read()


def vector_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input vector has 384 finite elements."""
    return storage.validate_vectors(_vectors(spark, data_dir))


def vector_text_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that have conflicting input vectors."""
    return storage.find_conflicting_vectors(_vectors(spark, data_dir))


def vector_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the vectors to a table in two batches, and read it back."""
    table = _new_scratch_table(spark, words.DEFAULT_TABLE)
    for load_no, batch in enumerate(
        split_at_timestamp(_vectors(spark, data_dir), "encoded_at"), start=1
    ):
        storage.append_vector_batch(batch, table, load_no)
    return table.read()


def vector_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the input vectors, then re-encode the table with another encoder."""
    table = _new_scratch_table(spark, words.DEFAULT_TABLE).replace(
        ensure_parallelism(_vectors(spark, data_dir))
    )
    return storage.reencode_table(table).read()


def vector_entry_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid vectors as JSON entries, and read them back."""
    export_dir = scratch_path(spark)
    write_entries(
        ensure_parallelism(
            filter_valid_vectors(_vectors(spark, data_dir)), keep_even_files=True
        ),
        export_dir,
    )
    return read_entries(spark, export_dir)


def nearest_vectors_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three vectors nearest to the latest query."""
    return neighbours.find_nearest_to_latest_query(
        _read_queries(spark, data_dir), _vectors(spark, data_dir)
    )


def nearest_vectors_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three vectors nearest to each query."""
    return neighbours.find_nearest_vectors(
        _read_queries(spark, data_dir), _vectors(spark, data_dir)
    )


def nearest_vectors_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each query against the vectors that existed as of its timestamp."""
    return neighbours.find_nearest_as_of(
        _read_queries(spark, data_dir), _vectors(spark, data_dir)
    )


def nearest_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three distinct texts nearest to each query, excluding its own."""
    return neighbours.find_nearest_texts(
        _read_queries(spark, data_dir), _vectors(spark, data_dir)
    )


def vector_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every vector at a distance below 0.6 from each query."""
    vectors = _read_vectors_without_timestamp(spark, data_dir)
    return radius_join(
        _read_queries(spark, data_dir), vectors, "query_id", "vector_id", SEARCH_RADIUS
    )


def related_words_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each query by three hops through the k-NN graph."""
    return neighbours.expand_related(
        _read_queries(spark, data_dir), _vectors(spark, data_dir)
    )


def encoder_swap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each query's matches would change under the trigram encoder."""
    return neighbours.compare_encoders(
        _read_queries(spark, data_dir), _vectors(spark, data_dir)
    )


def _index_in_two_loads(spark: SparkSession, data_dir: str) -> VectorIndex:
    path = scratch_path(spark)
    earlier, later = (
        batch.drop("encoded_at")
        for batch in split_at_timestamp(_vectors(spark, data_dir), "encoded_at")
    )
    build_vector_index(earlier, path, "vector_id")
    return append_to_index(later, path)


def vector_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the earlier vectors, append the later ones without a rebuild, and read the index back."""
    index_rows = _index_in_two_loads(spark, data_dir).read(with_commit=True)
    return index_rows.selectExpr(
        "vector_id", f"{COMMIT} > 1 AS appended", "cell_id", "centre_distance"
    )


def vector_compressed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the vectors into 96-byte codes, and search using those codes."""
    path = scratch_path(spark)
    vectors = _read_vectors_without_timestamp(spark, data_dir)
    compress_vectors(vectors, path, "vector_id")
    return search_compressed(_read_queries(spark, data_dir), vectors, path, "query_id")
