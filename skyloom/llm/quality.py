"""Document quality filtering based on per-language distributions of character classes and common words.

:func:`build_references` computes both histograms for each language in a corpus, and
:func:`evaluate_quality` measures each document's Jensen-Shannon distance from them.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    mark_run_starts,
    offsets_to_segment_ids,
)
from skyloom.llm.frames import nest_row, unnest_with_results
from skyloom.llm.texts import TextBuffer, TokenizedWords, iter_row_chunks
from skyloom.operators.ordering import top_k_per_group
from skyloom.parameters import validate_fraction
from skyloom.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:'\"()-"
LOWER, UPPER, UNCASED, DIGIT, SPACE, SENTENCE_MARK, SYMBOL, OTHER_SIGN, UNPRINTABLE = (
    CLASSES
) = range(9)
# Maps a Unicode general category, or its first letter, to a character class.
CATEGORY_CLASSES = {
    "Ll": LOWER,
    "Lu": UPPER,
    "Lt": UPPER,
    "L": UNCASED,
    "M": UNCASED,
    "N": DIGIT,
    "C": UNPRINTABLE,
}
NUM_COMMON_WORDS = 20
MASS_DUPLICATE_FRACTION = 1e-3
MAX_PENDING_COUNTS = 1 << 19
# Fixed-point step for summing square roots of class proportions, so the result is independent of summation order.
ROOT_STEP = 1e-6
CLASS_ROW, WORD_ROW, TOTAL_ROW, TEXT_ROW = range(4)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: Minimum word count (base rule).
        max_repeat_percent: Maximum percentage of words in repeated trigrams (base rule).
        max_char_distance: Maximum character class distance, from 0 to 1, for a long document.
        max_word_distance: Maximum common word distance. Both limits widen for short documents to allow for sampling noise.
        min_chars_judged: Texts with fewer characters skip the character class check.
        min_words_judged: Texts with fewer words skip the common word check.
        major_share: Minimum fraction of texts for a language's reference to apply to all documents, not just its own.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.22
    max_word_distance: float = 0.3
    min_chars_judged: int = 150
    min_words_judged: int = 50
    major_share: float = 0.01

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical character class proportions and counts of common ``words``, plus one count for all other words.

    The first entry in ``words`` is the empty string, which represents all words without letters.
    """

    lang: str
    class_shares: list[float]
    words: list[str]
    word_counts: list[int]


def _character_class(character: str) -> int:
    for members, char_class in (
        (" \t\n\v\f\r", SPACE),
        (SYMBOLS, SYMBOL),
        (SENTENCE_MARKS, SENTENCE_MARK),
    ):
        if character in members:
            return char_class
    category = unicodedata.category(character)
    return CATEGORY_CLASSES.get(category, CATEGORY_CLASSES.get(category[0], OTHER_SIGN))


def _histograms(
    row_idx: np.ndarray, bins: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        row_idx * num_bins + bins, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _class_histograms(texts: TextBuffer) -> np.ndarray:
    strings = texts.strings().to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _character_class(chr(code_point)) for code_point in distinct_code_points
    ]
    text_idx = offsets_to_segment_ids(
        sizes_to_offsets(np.fromiter(map(len, strings), np.int64))
    )
    return _histograms(text_idx, class_lookup[code_points], len(texts), len(CLASSES))


def _count_repeated_trigram_words(words: TokenizedWords) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    hashes, text_idx, starts = words.shingles(3)
    keys = hashes + mix64(np.arange(len(words.offsets)))[text_idx]
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~mark_run_starts(keys[order]))
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[order[np.append(duplicate_idx, duplicate_idx - 1)]][:, None]
        + np.arange(3)
    ] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _normalize_vocabulary(words: TokenizedWords) -> pa.Array:
    """Lowercase the vocabulary, trim ``SENTENCE_MARKS``, and replace words without letters with the empty string."""
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.strings()), SENTENCE_MARKS
    ).cast(pa.string())
    return pc.if_else(pc.match_substring_regex(normalized, r"\pL"), normalized, "")


def _chunk_counts(
    langs: pa.Array, texts: TextBuffer, rules: QualityRules
) -> Iterator[pa.Table]:
    """Yield per-language character class and word counts for the texts that pass the base rules."""
    words = TokenizedWords.of(texts)
    class_counts = _class_histograms(texts)
    encoded_langs = langs.dictionary_encode()
    passed = ~rules.base_failed(
        np.diff(words.offsets), _count_repeated_trigram_words(words)
    )
    vocabulary = _normalize_vocabulary(words)
    lang_ids = encoded_langs.indices.to_numpy().astype(np.int64)
    text_idx = words.owners()

    def build_table(
        kind: int, lang_codes: np.ndarray, items: pa.Array, counts: np.ndarray
    ) -> pa.Table:
        kinds = np.full(len(counts), kind, np.int32)
        return pa.table(
            {
                "lang": encoded_langs.dictionary.take(lang_codes),
                "kind": kinds,
                "item": items,
                "count": counts,
            }
        )

    lang_word_keys, counts = np.unique(
        (lang_ids[text_idx] << 32 | words.codes)[passed[text_idx]], return_counts=True
    )
    yield build_table(
        WORD_ROW,
        lang_word_keys >> 32,
        vocabulary.take(lang_word_keys & 0xFFFFFFFF),
        counts,
    )
    yield build_table(
        TOTAL_ROW,
        lang_ids[passed],
        pa.repeat("", passed.sum()),
        np.diff(words.offsets)[passed],
    )
    yield build_table(
        TEXT_ROW,
        lang_ids[passed],
        pa.repeat("", passed.sum()),
        np.ones(passed.sum(), np.int64),
    )
    sqrt_shares = (np.sqrt(_normalize_counts(class_counts[passed])) / ROOT_STEP).astype(
        np.int64
    )
    for char_class in CLASSES:
        yield build_table(
            CLASS_ROW,
            lang_ids[passed],
            pa.repeat(str(char_class), passed.sum()),
            sqrt_shares[:, char_class].copy(),
        )


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(["lang", "kind", "item"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})


def _dedupe_frequent_texts(docs_df: DataFrame) -> DataFrame:
    """Deduplicate texts that are frequent enough to skew a reference. There are at most 1,000 such texts."""
    hash_counts_df = docs_df.groupBy(F.xxhash64("text").alias("hash")).count()
    frequent_rows = hash_counts_df.filter(
        F.col("count") > max(1, docs_df.count() * MASS_DUPLICATE_FRACTION)
    ).collect()
    is_frequent = F.xxhash64("text").isin([row["hash"] for row in frequent_rows])
    return docs_df.filter(~is_frequent).union(docs_df.filter(is_frequent).distinct())


def _aggregate_references(ranked_df: DataFrame, num_common_words: int) -> DataFrame:
    """Aggregate the top counts, ranked by ``place``, into one row per language."""
    kind, item = F.col("kind"), F.col("item")

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def collect_sorted(condition: Column, order_col: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(
                    condition,
                    F.struct(F.col(order_col).alias("order"), "item", "count"),
                )
            )
        )

    lang_stats_df = ranked_df.groupBy("lang").agg(
        sum_if(kind == TEXT_ROW).alias("texts"),
        sum_if(kind == TOTAL_ROW).alias("all_words"),
        sum_if((kind == WORD_ROW) & (item == "")).alias("letterless"),
        F.transform(
            collect_sorted(kind == CLASS_ROW, "item"), lambda x: x["count"] ** 2
        ).alias("squares"),
        F.slice(
            collect_sorted((kind == WORD_ROW) & (item != ""), "place"),
            1,
            num_common_words,
        ).alias("common"),
    )
    other_words_expr = (
        "aggregate(common.count, all_words - letterless, (rest, used) -> rest - used)"
    )
    sum_squares_expr = "aggregate(squares, 0d, (so_far, other) -> so_far + other)"
    return lang_stats_df.selectExpr(
        "lang",
        "texts",
        f"transform(squares, square -> zeroifnull(try_divide(square, {sum_squares_expr}))) AS class_shares",
        "concat(array(''), common.item) AS words",
        f"concat(array(letterless), common.count, array({other_words_expr})) AS word_counts",
    )


def build_references(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = NUM_COMMON_WORDS,
) -> DataFrame:
    """Build histograms per ``lang`` from the documents that pass the base rules, counting heavily duplicated texts once.

    Returns a materialized DataFrame with one row per language, however rare, containing its number of ``texts``
    and the fields of :class:`LanguageReference`. Character class proportions are averaged in square-root space to
    limit the influence of low-quality outliers. A null language is treated as ``""``. Empty input gives empty output.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for chunk, texts in iter_row_chunks(batches):
            pending += _chunk_counts(chunk["lang"], texts, rules)
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                yield from _sum_counts(pending).to_batches()
                pending = []
        if pending:
            yield from _sum_counts(pending).to_batches()

    docs_df = docs_df.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.col("text").cast("binary")
    )
    partial_df = _dedupe_frequent_texts(docs_df).mapInArrow(
        count_partition, "lang string, kind int, item string, count bigint"
    )
    counts_df = partial_df.groupBy("lang", "kind", "item").agg(
        F.sum("count").alias("count")
    )
    order_by = [F.col("item") != "", F.desc("count"), "item"]
    ranked_df = top_k_per_group(
        counts_df,
        ["lang", "kind"],
        order_by,
        max(num_common_words + 1, len(CLASSES)),
        "place",
    )
    return materialize(_aggregate_references(ranked_df, num_common_words))


def jensen_shannon(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's base-2 Jensen-Shannon distance from ``reference``. Inputs do not need to be normalized."""
    observed = _normalize_counts(histograms)
    expected = _normalize_counts(reference)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _length_adjusted_limit(
    limit: float, num_bins: int, n_words: np.ndarray
) -> np.ndarray:
    """Widen a distance limit to allow for sampling noise in short texts, using the word count as the sample size.

    A sample of n draws from k bins diverges from its source by about (k - 1) / (8 n ln 2) bits; the limit allows twice that.
    """
    return np.sqrt(
        limit**2 + 2 * (num_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
    )


def _compute_quality_metrics(
    texts: TextBuffer,
    major_refs: Sequence[LanguageReference],
    minor_refs: pa.Array,
    rules: QualityRules,
) -> dict:
    """Score each text against ``major_refs`` and its own entry in ``minor_refs`` (JSON, or null if it has none)."""
    encoded_refs = minor_refs.dictionary_encode()
    references = [
        *major_refs,
        *(
            LanguageReference(**json.loads(ref_json))
            for ref_json in encoded_refs.dictionary.to_pylist()
        ),
    ]
    minor_ref_idx = (
        pc.add(encoded_refs.indices, len(major_refs)).fill_null(-1).to_numpy()
    )

    words = TokenizedWords.of(texts)
    class_counts = _class_histograms(texts)
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_trigram_words(words)
    base_failed = rules.base_failed(n_words, n_repeat_words)
    has_min_chars = class_counts.sum(axis=1) >= rules.min_chars_judged
    has_min_words = n_words >= rules.min_words_judged

    vocabulary = sorted({word for reference in references for word in reference.words})
    vocab_idx = (
        pc.index_in(_normalize_vocabulary(words), pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    text_word_keys, counts = np.unique(
        (words.owners() << 32 | vocab_idx)[vocab_idx >= 0], return_counts=True
    )

    nearest_idx = np.zeros(len(texts), np.int64)
    best_metrics = np.full((4, len(texts)), np.inf)
    for ref_idx, reference in enumerate(references):
        bins = np.full(len(vocabulary), len(reference.words))
        bins[[bisect_left(vocabulary, word) for word in reference.words]] = range(
            len(reference.words)
        )
        word_counts = np.zeros((len(texts), len(reference.word_counts)), np.int64)
        word_counts[text_word_keys >> 32, bins[text_word_keys & 0xFFFFFFFF]] = counts
        word_counts[:, -1] = n_words - word_counts[:, :-1].sum(axis=1)
        char_dist = jensen_shannon(class_counts, np.array(reference.class_shares))
        word_dist = jensen_shannon(word_counts, np.array(reference.word_counts))
        char_failed = (
            char_dist
            > _length_adjusted_limit(rules.max_char_distance, len(CLASSES), n_words)
        ) & has_min_chars
        word_failed = (
            word_dist
            > _length_adjusted_limit(
                rules.max_word_distance, word_counts.shape[1], n_words
            )
        ) & has_min_words
        # Penalize rejection so that references that accept a text always rank ahead of those that reject it.
        rejected = char_failed | word_failed
        metrics = np.stack(
            [2 * rejected + char_dist + word_dist, rejected, char_dist, word_dist]
        )
        is_closer = (metrics[0] < best_metrics[0]) & (
            (ref_idx < len(major_refs)) | (minor_ref_idx == ref_idx)
        )
        nearest_idx[is_closer], best_metrics[:, is_closer] = (
            ref_idx,
            metrics[:, is_closer],
        )

    is_unscored = np.isinf(best_metrics[0]) | (n_words == 0)
    langs = pa.array([reference.lang for reference in references], pa.string())
    return {
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, SPACE],
        "n_symbols": class_counts[:, SYMBOL].copy(),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.binary().to_pylist()), np.int64
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (is_unscored | (best_metrics[1] == 0)),
        "nearest_lang": langs.take(pa.array(nearest_idx, mask=is_unscored)),
        "char_distance": pa.array(best_metrics[2], mask=is_unscored),
        "word_distance": pa.array(best_metrics[3], mask=is_unscored),
    }


def evaluate_quality(
    docs_df: DataFrame, references_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add base counts, distances from the nearest language reference, and a ``kept`` flag for each full ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts
    ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated trigrams. A document is kept if it passes the base rules and is within the
    distance limits of the reference for its own ``lang`` or for any major language. Rare languages are thus
    evaluated against their own reference, and a wrong or missing ``lang`` does not penalize major-language text.

    A null or blank text has no words, fails the base rules and has null distances. Without references, only
    the base rules apply. Ties resolve to the alphabetically first major language. Rows are evaluated
    independently, empty input gives empty output, and result columns overwrite existing columns of the same name.
    At most ``1 / major_share`` references are collected to the driver. The rest are joined on ``lang``, which
    only causes a shuffle if there are too many for Spark to broadcast.
    """
    validate_fraction(rules.major_share, "major_share")
    is_major = F.col("texts") >= rules.major_share * (
        references_df.agg(F.sum("texts")).first()[0] or 0
    )
    major_refs = [
        LanguageReference(**row.asDict())
        for row in sorted(references_df.filter(is_major).drop("texts").collect())
    ]
    minor_df = (
        references_df.filter(~is_major)
        .drop("texts")
        .select("lang", F.to_json(F.struct("*")).alias("own"))
    )

    text = F.col("text").cast("binary")
    if "lang" in docs_df.columns:
        nested_df = (
            nest_row(docs_df, text=text, lang=F.coalesce("lang", F.lit("")))
            .join(minor_df, "lang", "left")
            .drop("lang")
        )
    else:
        nested_df = nest_row(docs_df, text=text, own=F.lit(None).cast("string"))
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, nearest_lang string, char_distance double, word_distance double"
    )
    return unnest_with_results(
        nested_df,
        lambda chunk, texts: _compute_quality_metrics(
            texts, major_refs, chunk["own"], rules
        ),
        schema,
    )
