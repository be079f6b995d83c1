"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from word and prefix features, and a noisy-OR combines
those scores. Only document-level labels are needed; the sentence scores then locate the toxic spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.expressions import bind_once
from skyloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mark_run_starts,
    offsets_to_segment_ids,
)
from skyloom.llm.frames import sample_by_hash, with_text_results
from skyloom.llm.texts import TextBuffer, TokenizedWords, is_space, iter_row_chunks
from skyloom.operators.distribution import ensure_parallelism
from skyloom.operators.ordering import top_k_per_group
from skyloom.parameters import validate_count
from skyloom.sources.scratch import materialize, scratch_scope

MAX_DOCUMENTS = 16_000
MAX_BYTES = 64 << 20
MAX_FEATURES = 4096
# A feature must be this many times as frequent in toxic documents as in clean ones, which excludes stop words.
MIN_LIFT = 1.5
SKETCH_SIZE = 2
MAX_TEXTS_PER_SKETCH = 3
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Cap sentence scores below 1 so each additional toxic sentence in a document still contributes to the gradient.
MAX_SENTENCE_SCORE = 0.8
SPARSITY_PENALTY = 0.03
TRAINING_STEPS = 400
# Warm-up steps before the L1 penalty starts shrinking the weights of redundant features.
UNREGULARIZED_STEPS = 50
LEARNING_RATE = 0.25
MIN_LOGIT = -16.0
OFFENCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is ``bias`` plus its feature ``weights``; ``leak`` is a document's baseline toxicity probability.

    A feature is a lowercase word prefix, or a whole word followed by a space.
    A sentence's score increases with its logit from 0 to ``MAX_SENTENCE_SCORE``.
    """

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = MIN_LOGIT
    leak: float = 0.0


@dataclass(frozen=True)
class _Sentences:
    """Sentences with at least one word: their byte ranges, their text indices, and each word's sentence index."""

    words: TokenizedWords
    of_word: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> _Sentences:
        """Split texts into sentences at newlines, and at ``.``, ``?`` or ``!`` followed by whitespace."""
        data = texts.data
        is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
        words = TokenizedWords.of(
            texts, is_letter | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
        )
        is_terminator = (data == ord(".")) | (data == ord("?")) | (data == ord("!"))
        is_boundary = np.concatenate(
            [[False], is_terminator & np.roll(is_space(data), -1) | (data == ord("\n"))]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_counts = np.diff(np.searchsorted(words.starts, boundaries))
        offsets = sizes_to_offsets(word_counts[word_counts > 0])
        starts = words.starts[offsets[:-1]]
        doc_indices = offsets_to_segment_ids(np.searchsorted(starts, texts.offsets))
        return cls(
            words,
            offsets_to_segment_ids(offsets),
            doc_indices,
            starts,
            boundaries[1:][word_counts > 0],
        )

    def features(self) -> Iterator[pa.Array]:
        """Yield one array per feature type, holding each vocabulary word's feature or null."""
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.words.vocabulary.strings()), "«»„“”‘’¿¡…–— "
        ).cast(pa.string())
        yield pc.binary_join_element_wise(normalized, " ", "")
        lengths = pc.utf8_length(normalized)
        for stem_length in STEM_LENGTHS:
            yield pc.if_else(
                pc.greater_equal(lengths, stem_length),
                pc.utf8_slice_codeunits(normalized, 0, stem_length),
                None,
            )

    def feature_places(self, known_features: pa.Array) -> Iterator[np.ndarray]:
        """Yield one array per feature type, holding each vocabulary word's index in ``known_features`` or -1."""
        return (
            pc.index_in(values, known_features).fill_null(-1).to_numpy()
            for values in self.features()
        )


def _minhash_sketch(words: Column) -> Column:
    """Hash a text's bottom-k word trigram hashes into a sketch that near-duplicates usually share."""
    shingle_hashes = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.xxhash64(
        F.slice(F.sort_array(F.array_distinct(shingle_hashes)), 1, SKETCH_SIZE)
    )


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample texts by a hash of their id, giving each class half of the document and byte limits.

    Texts per sketch are capped; otherwise a large group of near-duplicates would make all its words look predictive.
    """
    toxic, clean = (
        sample_by_hash(labels.filter(f"toxic = {label}"), max_documents // 2, "doc_id")
        for label in (1, 0)
    )
    # The two limits bound the size of this broadcast and everything downstream.
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    texts = ensure_parallelism(
        materialize(texts.groupBy("toxic", "lot").agg(F.max("text").alias("text")))
    )
    with_size = texts.withColumn("bytes", F.zeroifnull(F.octet_length("text"))).filter(
        F.col("bytes") <= max_bytes // 2
    )
    with_sketch = with_size.withColumn(
        "sketch", bind_once(F.split("text", " "), _minhash_sketch)
    )
    capped = top_k_per_group(
        with_sketch, ["toxic", "sketch"], ["lot"], MAX_TEXTS_PER_SKETCH
    )
    with_running_total = capped.withColumn(
        "so_far", F.sum("bytes").over(Window.partitionBy("toxic").orderBy("lot"))
    )
    selected = F.broadcast(with_running_total.filter(F.col("so_far") <= max_bytes // 2))
    return materialize(
        texts.join(selected, ["toxic", "lot"], "left_semi").withColumn(
            "text", F.expr("binary(text)")
        )
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency, both in toxic documents and overall."""
    for rows, texts in iter_row_chunks(batches):
        sentences = _Sentences.of(texts)
        labels = rows["toxic"].to_numpy()
        words = sentences.words
        doc_word_pairs = np.sort(words.owners() << 32 | words.codes)
        doc_word_pairs = doc_word_pairs[mark_run_starts(doc_word_pairs)]
        for values in sentences.features():
            encoded = values.dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy()[
                doc_word_pairs & 0xFFFFFFFF
            ]
            doc_feature_pairs = np.sort(
                (doc_word_pairs >> 32 << 32 | codes)[codes >= 0]
            )
            doc_feature_pairs = doc_feature_pairs[mark_run_starts(doc_feature_pairs)]
            toxic_freq = np.bincount(
                doc_feature_pairs & 0xFFFFFFFF, labels[doc_feature_pairs >> 32]
            ).astype(np.int64)
            doc_freq = np.bincount(doc_feature_pairs & 0xFFFFFFFF)
            yield pa.record_batch(
                {"feature": encoded.dictionary, "toxic": toxic_freq, "seen": doc_freq}
            )


def _select_features(
    sample: DataFrame, num_toxic: int, num_docs: int, max_features: int
) -> list[str]:
    """Select the features most predictive of toxicity, using a likelihood-ratio test.

    A larger sample has more words that could pass by chance, so the threshold grows with the log of the sample size.
    """

    def log_likelihood(positive: Column, count: Column) -> Column:
        terms = (
            F.zeroifnull(n * F.log(F.try_divide(n, count)))
            for n in (positive, count - positive)
        )
        return sum(terms, F.lit(0.0))

    counts = sample.mapInArrow(
        _count_document_frequencies, "feature string, toxic bigint, seen bigint"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    toxic_freq = F.col("toxic")
    doc_freq = F.col("seen")
    split_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    scored = counts.withColumn(
        "evidence",
        2 * (split_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_docs))),
    )
    has_min_lift = toxic_freq / num_toxic >= MIN_LIFT * (doc_freq - toxic_freq) / (
        num_docs - num_toxic
    )
    significant = scored.filter(
        has_min_lift & (F.col("evidence") >= 2 * math.log(num_docs) + 2)
    )
    return [
        row["feature"]
        for row in significant.orderBy(F.desc("evidence"), "feature").take(max_features)
    ]


def _collect_feature_bags(sample: DataFrame, features: list[str]) -> pa.Table:
    """Collect each sampled document's label, sentence count and feature occurrences by sentence."""

    def extract_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            sentences = _Sentences.of(texts)
            feature_indices = np.column_stack(
                list(sentences.feature_places(pa.array(features, pa.string())))
            )
            word_indices, feature_types = np.nonzero(
                (feature_indices >= 0)[sentences.words.codes]
            )
            sentence_counts = np.bincount(sentences.owners, minlength=len(rows))
            doc_indices = sentences.owners[sentences.of_word[word_indices]]
            hit_counts = np.bincount(doc_indices, minlength=len(rows))
            hits = (
                sentences.of_word[word_indices]
                - sizes_to_offsets(sentence_counts)[doc_indices],
                feature_indices[sentences.words.codes[word_indices], feature_types],
            )
            columns = [
                rows["toxic"],
                rows["lot"],
                sentence_counts,
                *(to_list_array(hit.astype(np.int32), hit_counts) for hit in hits),
            ]
            yield pa.record_batch(
                columns, ["toxic", "lot", "sentences", "in_sentence", "feature"]
            )

    schema = "toxic int, lot double, sentences bigint, in_sentence array<int>, feature array<int>"
    return (
        sample.mapInArrow(extract_bags, schema)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("lot", "ascending")])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _hazards(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence logit's hazard, -log(1 - score), and its derivative. A noisy-OR sums the hazards."""
    scores = MAX_SENTENCE_SCORE * _sigmoid(logits)
    return -np.log1p(-scores), scores * (1 - scores / MAX_SENTENCE_SCORE) / (1 - scores)


def _fit(
    bags: pa.Table, features: list[str], class_weights: tuple[float, float]
) -> ToxicityModel:
    """Maximize the noisy-OR likelihood of the labels with Adam, keeping the weights sparse and non-negative."""
    is_toxic = bags["toxic"].to_numpy() == 1
    sentence_counts = bags["sentences"].to_numpy()
    sample_weights = np.where(is_toxic, class_weights[1], class_weights[0])
    hit_feature = pc.list_flatten(bags["feature"]).to_numpy()
    hit_key = (
        pc.list_parent_indices(bags["feature"]).to_numpy() << 32
        | pc.list_flatten(bags["in_sentence"]).to_numpy()
    )

    # Parameter layout: the feature weights, then the bias (a featureless sentence's logit) and the leak logit.
    params = np.append(np.zeros(len(features)), [-9.0, -5.0])
    lower_bounds = np.append(np.zeros(len(features)), [MIN_LOGIT, MIN_LOGIT])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    is_first_hit = mark_run_starts(hit_key)
    hit_sentence = is_first_hit.cumsum() - 1
    doc_indices = hit_key[is_first_hit] >> 32
    featureless_counts = sentence_counts - np.bincount(doc_indices, minlength=len(bags))
    for step in range(1, TRAINING_STEPS + 1):
        sentence_hazards, sentence_slopes = _hazards(
            params[-2] + np.bincount(hit_sentence, params[hit_feature])
        )
        base_hazards, base_slopes = _hazards(params[-2:])
        hazards = (
            np.bincount(doc_indices, sentence_hazards, len(bags))
            + featureless_counts * base_hazards[0]
            + base_hazards[1]
        )
        hazard_grad = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        logit_grad = hazard_grad[doc_indices] * sentence_slopes
        gradient = np.append(
            np.bincount(hit_feature, logit_grad[hit_sentence], len(features))
            + SPARSITY_PENALTY * (step > UNREGULARIZED_STEPS),
            [
                logit_grad.sum() + hazard_grad @ featureless_counts * base_slopes[0],
                hazard_grad.sum() * base_slopes[1],
            ],
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(
            params - LEARNING_RATE * min(1, 2 - 2 * step / TRAINING_STEPS) * update,
            lower_bounds,
        )

    weights = {
        feature: weight
        for feature, weight in zip(features, params.tolist())
        if weight > 0
    }
    return ToxicityModel(
        weights, float(params[-2]), float(MAX_SENTENCE_SCORE * _sigmoid(params[-1]))
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a sentence-level model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The model is fitted on at most ``max_documents`` untruncated texts totalling at most ``max_bytes``.
    Each class gets half of both limits and is reweighted to its true proportion. Duplicate rows count
    once, and rows with a null id or label are ignored.
    Without examples of both classes, the model classifies nothing as toxic.
    """
    validate_count(max_documents, "max_documents", minimum=2)
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    with scratch_scope():
        sample = _training_sample(docs, labels, max_documents, max_bytes)
        label_counts, sample_counts = (
            dict(df.groupBy("toxic").count().collect()) for df in (labels, sample)
        )
        if len(sample_counts) < 2:
            return ToxicityModel()
        features = _select_features(
            sample, sample_counts[1], sample_counts[0] + sample_counts[1], max_features
        )
        bags = _collect_feature_bags(sample, features)
    sample_fraction = len(bags) / sum(label_counts.values())
    return _fit(
        bags,
        features,
        (
            sample_fraction * label_counts[0] / sample_counts[0],
            sample_fraction * label_counts[1] / sample_counts[1],
        ),
    )


def _score_texts(texts: TextBuffer, model: ToxicityModel) -> dict:
    sentences = _Sentences.of(texts)
    weights = np.array([*model.weights.values(), 0.0])
    word_weights = sum(
        weights[indices]
        for indices in sentences.feature_places(
            pa.array(list(model.weights), pa.string())
        )
    )
    logits = model.bias + np.bincount(
        sentences.of_word, word_weights[sentences.words.codes]
    )
    scores = -np.expm1(
        np.log1p(-model.leak)
        - np.bincount(sentences.owners, _hazards(logits)[0], len(texts))
    )
    sentence_scores = MAX_SENTENCE_SCORE * _sigmoid(logits)

    max_logits = np.full(len(texts), -np.inf)
    np.maximum.at(max_logits, sentences.owners, logits)
    is_top_offence = (
        (logits == max_logits[sentences.owners])
        & (logits > model.bias)
        & (scores[sentences.owners] >= OFFENCE_THRESHOLD)
    )
    offence_indices = np.flatnonzero(
        is_top_offence | (sentence_scores >= OFFENCE_THRESHOLD)
    )
    doc_indices = sentences.owners[offence_indices]
    bounds = (
        (offsets[offence_indices] - texts.offsets[doc_indices]).astype(np.int32)
        for offsets in (sentences.starts, sentences.ends)
    )
    offences = pa.StructArray.from_arrays(
        [*bounds, sentence_scores[offence_indices]], ["start", "end", "score"]
    )
    return {
        "score": scores,
        "predicted": (scores >= OFFENCE_THRESHOLD).astype(np.int32),
        "offences": to_list_array(
            offences, np.bincount(doc_indices, minlength=len(texts))
        ),
    }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full ``text``, adding ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``offences``.

    An offence is a sentence that scores at least 0.5, or the top-scoring sentence of a toxic document,
    including ties. Each has a ``score`` and zero-based UTF-8 byte offsets ``start`` and ``end`` (exclusive).
    A null text or one with no words scores the model's ``leak``. Rows are scored independently, empty
    input gives empty output, and existing columns with an output name are overwritten. Does not shuffle.
    """
    schema = "score double, predicted int, offences array<struct<start: int, end: int, score: double>>"
    return with_text_results(docs, lambda texts: _score_texts(texts, model), schema)
