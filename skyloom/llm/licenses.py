"""Licence notice detection with a trained paragraph classifier, using only built-in Spark functions.

A sparse logistic regression over word n-grams predicts each paragraph's licence family, or
unknown. Probabilities are calibrated on held-out paragraphs, and a prediction is confirmed if the
paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.expressions import bind_once
from skyloom.llm.frames import (
    nest_row,
    nested_literal,
    deterministic_rand,
    sample_by_hash,
    unnest_row,
)
from skyloom.llm.license_notices import (
    STOP_WORDS,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    TEMPLATES,
    UNKNOWN,
)
from skyloom.parameters import validate_count, validate_fraction
from skyloom.sources.scratch import materialize, scratch_scope

# Any line break, except after a hard-wrapped line (55 to 120 characters, ending mid-sentence).
PARAGRAPH_BREAK = r"\n(?<!(?:\A|\n)[^\n]{54,119}[^\s.!?]\r?\n)"
MAX_EXAMPLES = 20_000
MAX_FEATURES = 4096
BACKGROUND_DOCUMENTS = 200
VARIANTS_PER_TEMPLATE = 40
WORD_DROPOUT_RATE = 0.06
# The L1 part of the penalty sets most weights to zero.
FIT_SETTINGS = {
    "regParam": 3e-4,
    "elasticNetParam": 0.3,
    "standardization": False,
    "maxIter": 60,
}
HOLDOUT_FRACTION = 0.25
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
MIN_PROBABILITY = 0.5
MIN_CONTAINMENT = 0.6


@dataclass(frozen=True)
class LicenseModel:
    """A linear classifier over ``classes`` (``unknown`` first), with per-class intercepts and sparse n-gram weights."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def logits(self, words: Column) -> Column:
        """Add a paragraph's n-gram weights to the intercepts, looking them up in a hash table literal."""
        buckets: list[list[dict]] = [[] for _ in range(max(1, len(self.weights)))]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)].append(
                {"gram": ngram, "weights": list(weights)}
            )
        table = nested_literal(
            buckets, "array<array<struct<gram: string, weights: array<double>>>>"
        )

        def lookup_entries(ngram: Column) -> Column:
            bucket = F.get(table, (F.crc32(ngram) % len(buckets)).cast("int"))
            return F.filter(bucket, lambda entry: entry["gram"] == ngram)

        def add_weights(acc: Column, entry: Column) -> Column:
            return F.zip_with(
                acc, entry["weights"], lambda total, weight: total + weight
            )

        matched_entries = F.flatten(F.transform(_ngrams(words), lookup_entries))
        return F.aggregate(
            matched_entries,
            nested_literal(list(self.intercepts), "array<double>"),
            add_weights,
        )

    def cue_words(self) -> list[str]:
        """Return one keyword per weighted n-gram; a paragraph containing none of them has no active features."""
        return sorted(
            {
                max(filter(_is_content_word, ngram.split()), key=len)
                for ngram in self.weights
            }
        )


def _is_content_word(word: str) -> bool:
    return word not in STOP_WORDS and not word.isdigit()


def _words(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(
        F.zip_with(
            words,
            next_words,
            lambda word, next_word: F.concat(word, F.lit(" "), next_word),
        )
    )


def _ngrams(words: Column) -> Column:
    return F.array_union(words, _bigrams(words))


def _probabilities(
    logits: Column, temperature: Column | float, unknown_shift: Column | float
) -> Column:
    def normalize(exp_scores: Column) -> Column:
        total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total,
            lambda divisor: F.transform(exp_scores, lambda value: value / divisor),
        )

    def softmax(scores: Column) -> Column:
        return bind_once(
            F.transform(scores, lambda score: F.exp(score - F.array_max(scores))),
            normalize,
        )

    scaled = F.transform(
        logits,
        lambda logit, i: logit / temperature + (i == 0).cast("int") * unknown_shift,
    )
    return bind_once(scaled, softmax)


def _containment(template_bigrams: Column, paragraph_bigrams: Column) -> Column:
    """Return the fraction of a template's distinct bigrams that occur in a paragraph."""
    overlap = F.size(F.array_intersect(template_bigrams, paragraph_bigrams))
    return F.try_divide(overlap, F.size(F.array_distinct(template_bigrams)))


def _best_containment(templates: Column, words: Column) -> Column:
    def max_containment(bigrams: Column) -> Column:
        return F.array_max(
            F.transform(templates, lambda template: _containment(template, bigrams))
        )

    return F.coalesce(bind_once(_bigrams(words), max_containment), F.lit(0.0))


def _template_bigrams(templates: Sequence[str]) -> list[list[str]]:
    tokenized = (re.findall(r"[^\W_]+", template.lower()) for template in templates)
    return [[" ".join(pair) for pair in pairwise(words)] for words in tokenized]


def generate_default_examples(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    background_documents: int = BACKGROUND_DOCUMENTS,
) -> DataFrame:
    """Generate training examples (``paragraph``, ``family``) for an unlabelled corpus.

    Templates and hard negatives are augmented with word dropout and common prefixes. Paragraphs
    from ``background_documents`` sampled documents are also labelled unknown if they resemble no template.
    """
    labelled = [
        {"family": family, "paragraph": text}
        for family, texts in templates.items()
        for text in texts
    ]
    labelled += [{"family": UNKNOWN, "paragraph": text} for text in HARD_NEGATIVES]
    seed_examples = F.inline(
        nested_literal(labelled, "array<struct<family: string, paragraph: string>>")
    )
    variants = docs.sparkSession.range(
        0, VARIANTS_PER_TEMPLATE, numPartitions=1
    ).select("id", seed_examples)
    retained_words = F.filter(
        _words(F.col("paragraph")),
        lambda _, i: deterministic_rand("id", "paragraph", i) >= WORD_DROPOUT_RATE,
    )
    prefix = F.get(
        nested_literal(NOTICE_PREFIXES, "array<string>"),
        (F.col("id") % len(NOTICE_PREFIXES)).cast("int"),
    )
    augmented = variants.select(
        F.concat_ws(" ", prefix, retained_words).alias("paragraph"), "family"
    )

    sampled_docs = sample_by_hash(
        docs.select("doc_id", "text"), background_documents, "doc_id", "text"
    )
    paragraphs = sampled_docs.select(
        F.explode(F.array_distinct(F.split("text", PARAGRAPH_BREAK))).alias("paragraph")
    )
    template_bigrams = nested_literal(
        _template_bigrams([text for texts in templates.values() for text in texts]),
        "array<array<string>>",
    )
    is_negative = (
        bind_once(
            _words(F.col("paragraph")),
            lambda words: _best_containment(template_bigrams, words),
        )
        < MIN_CONTAINMENT / 2
    )
    return materialize(
        augmented.union(
            paragraphs.filter(is_negative).withColumn("family", F.lit(UNKNOWN))
        )
    )


def _calibrate_model(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    """Grid search for the temperature and unknown-class shift that minimize log loss on the holdout set."""
    grid = [
        {"temperature": temperature, "shift": shift}
        for temperature in TEMPERATURES
        for shift in UNKNOWN_SHIFTS
    ]
    scored = holdout.select("label", model.logits(F.col("words")).alias("logits"))
    trials = scored.select(
        "*",
        F.inline(
            nested_literal(grid, "array<struct<temperature: double, shift: double>>")
        ),
    )
    label_prob = F.get(
        _probabilities(F.col("logits"), F.col("temperature"), F.col("shift")),
        F.col("label"),
    )
    losses = (
        trials.groupBy("temperature", "shift")
        .agg(F.sum(-F.log(label_prob + 1e-12)).alias("loss"))
        .collect()
    )
    if not losses:
        return model
    best = min(sorted(losses), key=lambda row: row["loss"])
    return replace(model, temperature=best["temperature"], unknown_shift=best["shift"])


def train_license_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> LicenseModel:
    """Fit and calibrate the classifier on at most ``max_examples`` rows of ``paragraph`` and ``family``.

    Negative examples have the family ``unknown``. The features are the ``max_features`` most frequent
    unigrams and bigrams of the other families. Rows with a null are ignored; if no licence examples
    remain, the model always predicts unknown.
    """
    validate_count(max_examples, "max_examples", minimum=1)
    rows = sample_by_hash(
        examples.select("paragraph", "family").dropna(),
        max_examples,
        "paragraph",
        "family",
    )
    rows = rows.select("family", "lot", _words(F.col("paragraph")).alias("words"))
    with scratch_scope():
        # The sample is bounded, so use one partition to avoid a shuffle in each of the many small passes.
        sample = materialize(
            rows.withColumn("grams", _ngrams(F.col("words")))
        ).coalesce(1)
        is_holdout = deterministic_rand("lot") < HOLDOUT_FRACTION
        notices = sample.filter(~is_holdout & (F.col("family") != UNKNOWN))
        classes = [UNKNOWN, *sorted(notices.agg(F.collect_set("family")).first()[0])]
        ngram_counts = (
            notices.select(F.explode("grams").alias("gram")).groupBy("gram").count()
        )
        top_ngrams = ngram_counts.orderBy(F.desc("count"), "gram").take(max_features)
        vocabulary = [
            ngram
            for ngram, _ in top_ngrams
            if any(map(_is_content_word, ngram.split()))
        ]
        if not vocabulary:
            return LicenseModel([UNKNOWN], [0.0], {})

        label = (
            F.array_position(
                nested_literal(classes, "array<string>"), F.col("family")
            ).cast("int")
            - 1
        )
        sample = sample.withColumn("label", label).filter("label >= 0")
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="grams", outputCol="features", binary=True
        )
        estimator = LogisticRegression(family="multinomial", **FIT_SETTINGS)
        lr_model = estimator.fit(vectorizer.transform(sample.filter(~is_holdout)))
        coefficients = lr_model.coefficientMatrix.toArray().T.round(3).tolist()
        weights = {
            ngram: ngram_weights
            for ngram, ngram_weights in zip(vocabulary, coefficients)
            if any(ngram_weights)
        }
        model = LicenseModel(
            classes, lr_model.interceptVector.toArray().tolist(), weights
        )
        return _calibrate_model(model, sample.filter(is_holdout))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_probability: float = MIN_PROBABILITY,
    min_containment: float = MIN_CONTAINMENT,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Classify every paragraph of each ``text``; add the detected ``notices`` and the confirmed ``licenses``.

    A notice has its zero-based ``paragraph`` index, its ``family``, a ``probability`` of at least
    ``min_probability``, the highest ``containment`` among that family's templates, and whether that
    reaches ``min_containment`` (``confirmed``). ``licenses`` lists the distinct confirmed families, sorted.

    ``paragraph_break`` is a regex; by default each line is a paragraph, and wrapped lines stay together.

    A null or empty text yields two empty arrays. Ties resolve to unknown, then to the first family by
    name. Rows are scanned independently, empty input produces empty output, and existing columns with
    the same name as a result column are replaced. Requires no shuffle.
    """
    validate_fraction(min_probability, "min_probability")
    bigrams_by_class = [
        _template_bigrams(templates.get(name, ())) for name in model.classes
    ]
    template_bigrams = nested_literal(bigrams_by_class, "array<array<array<string>>>")
    cue_words = model.cue_words()

    def classify(words: Column, index: Column) -> Column:
        def build_notice(class_probs: Column) -> Column:
            probability = F.array_max(class_probs)
            predicted_class = F.array_position(class_probs, probability).cast("int") - 1
            notice_struct = F.struct(
                index.alias("paragraph"),
                F.get(
                    nested_literal(list(model.classes), "array<string>"),
                    predicted_class,
                ).alias("family"),
                probability.alias("probability"),
                _best_containment(
                    F.get(template_bigrams, predicted_class), words
                ).alias("containment"),
            )
            return F.when(
                (predicted_class > 0) & (probability >= min_probability), notice_struct
            )

        class_probs = _probabilities(
            model.logits(words), model.temperature, model.unknown_shift
        )
        return F.when(
            F.exists(words, lambda word: word.isin(cue_words)),
            bind_once(class_probs, build_notice),
        )

    def add_confirmed_flag(notice: Column) -> Column:
        return notice.withField("confirmed", notice["containment"] >= min_containment)

    paragraphs = F.split(F.coalesce("text", F.lit("")), paragraph_break)
    predictions = F.transform(
        paragraphs,
        lambda text, index: bind_once(
            _words(text), lambda words: classify(words, index)
        ),
    )
    scanned = nest_row(
        docs,
        notices=F.transform(
            F.filter(predictions, lambda notice: notice.isNotNull()), add_confirmed_flag
        ),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])["family"]
    return unnest_row(
        scanned.withColumn("licenses", F.sort_array(F.array_distinct(confirmed))),
        ["licenses", "notices"],
    )
