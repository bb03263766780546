"""Toxicity scoring with a weighted lexicon, either hand-written or trained on labelled documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.lexicon import TextNormaliser, TermMatcher
from tillcast.llm.lookups import broadcast_if_small, hash_sample
from tillcast.llm.texts import (
    make_row_udf,
    broadcast_model,
    text_or_empty,
    with_struct_fields,
)
from tillcast.sources.locations import materialize

THRESHOLD = 0.7

# Benign phrases containing a word that is often used as an insult.
ALLOWLIST_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Length normalisation divides evidence by (1 + words / SHORT_TEXT_WORDS) ** LENGTH_POWER. An exponent below 1 discounts
# an isolated match in a long text without diluting a toxic passage so much that it is missed.
SHORT_TEXT_WORDS = 100
LENGTH_POWER = 0.25

# Prior probability that a word is toxic. Training assumes that a toxic word multiplies a text's odds by TERM_ODDS.
TOXIC_WORD_SHARE = 0.001
TERM_ODDS = 80.0
MIN_WEIGHT = 0.02
MAX_TERM_LENGTH = 40

# A toxic text counts towards only this many top-ranked terms, so its duplicates cannot inflate its other words' weights.
VOTES_PER_TEXT = 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted lexicon that scores a text as sigmoid(``bias`` + ``slope`` * ln(1 + length-normalised evidence))."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    bias: float = -4.0
    slope: float = 8.0


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``), ``n_words`` and ``terms``.

    Evidence is the sum of the weights of all term matches. A text with no evidence, such as an empty or null one, gets
    the lexicon's minimum score.

    Texts are never truncated. Each input row, including duplicates, produces one output row. Output columns overwrite
    existing columns with the same names.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    model_broadcast = broadcast_model(
        docs.sparkSession, (TermMatcher(terms, lexicon.exceptions), terms, weights)
    )

    def compute_evidence(text: str) -> tuple[float, int, list[str]]:
        matcher, term_names, term_weights = model_broadcast.value
        hits, word_count = matcher.find(text)
        return (
            max(0.0, sum(term_weights[hit] for hit in hits)),
            word_count,
            sorted({term_names[hit] for hit in hits}),
        )

    matches = make_row_udf(
        compute_evidence, "evidence double, n_words long, terms array<string>"
    )(text_or_empty())
    score = 1 / (
        1
        + F.exp(
            -lexicon.bias
            - lexicon.slope * _toxicity_signal(matches.evidence, matches.n_words)
        )
    )
    prediction = matches.withField("score", score).withField(
        "predicted", (score >= threshold).cast("int")
    )
    return with_struct_fields(
        docs, prediction, "score", "predicted", "n_words", "terms"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``."""
    scored = with_toxicity(
        docs.select(F.struct("*").alias("document"), "text"), lexicon, threshold
    )
    return scored.filter(F.col("predicted") == 0).select("document.*")


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    allowlist: Sequence[str] = ALLOWLIST_PHRASES,
    max_examples: int = 200_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Train a lexicon of up to ``max_terms`` words on up to ``max_examples`` documents labelled ``toxic`` 1 or 0.

    A word's weight is the posterior probability that it is toxic. The score is then calibrated on the same examples
    using leave-one-out weights. Examples are sampled by a hash of their ID and deduplicated by text. Null labels are
    ignored, and conflicting labels resolve to toxic. If either class is missing, the lexicon is empty.
    """
    examples = _sample_labelled_examples(docs, labels, max_examples)
    doc_freqs = materialize(_document_frequencies(examples), "word_labels")
    toxic_total, clean_total = doc_freqs.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (toxic_total and clean_total):
        return Lexicon({}, allowlist)

    # Log-likelihood ratios: what each clean or toxic text containing a word adds to the log odds that the word is toxic.
    clean_llr = -np.log1p(
        (TERM_ODDS - 1) * toxic_total / (toxic_total + clean_total)
    ).item()
    toxic_llr = np.log(TERM_ODDS).item() + clean_llr
    prior = _logit(TOXIC_WORD_SHARE)
    log_odds = prior + toxic_llr * F.col("toxic") + clean_llr * F.col("clean")
    candidates = doc_freqs.filter(
        log_odds - clean_llr * F.sign("clean") >= _logit(MIN_WEIGHT)
    )
    candidates = candidates.orderBy(log_odds.desc(), "word").limit(max_terms).collect()
    words = [row.word for row in candidates]
    clean_freqs = np.array([row.clean for row in candidates])

    matches = make_row_udf(
        TermMatcher(words, allowlist).find, "hits array<int>, n_words long"
    )(F.col("text"))
    matched_df = materialize(
        with_struct_fields(examples, matches, "hits", "n_words").drop("text"),
        "matched_examples",
    )
    top_terms = F.explode(
        F.slice(F.array_sort(F.array_distinct("hits")), 1, VOTES_PER_TEXT)
    ).alias("term")
    toxic_freqs = np.zeros(len(words))
    for term, count in (
        matched_df.filter("toxic").select(top_terms).groupBy("term").count().collect()
    ):
        toxic_freqs[term] = count

    def get_weights(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        weights = _logistic(prior + toxic_llr * toxic_counts + clean_llr * clean_counts)
        return np.where(weights >= MIN_WEIGHT, weights, 0)

    loo_weights = {
        True: get_weights(toxic_freqs - 1, clean_freqs),
        False: get_weights(toxic_freqs, clean_freqs - 1),
    }
    evidence = make_row_udf(
        lambda hits, is_toxic: loo_weights[is_toxic][hits].sum(), "double"
    )("hits", "toxic")
    bias, slope = _fit_calibration(
        matched_df.select(
            _toxicity_signal(evidence, F.col("n_words")).alias("strength"), "toxic"
        )
    )
    weights = {
        word: weight
        for word, weight in zip(words, get_weights(toxic_freqs, clean_freqs).tolist())
        if weight
    }
    return Lexicon(weights, allowlist, bias, slope)


def _toxicity_signal(evidence: Column, word_count: Column) -> Column:
    return F.log1p(evidence / F.pow(1 + word_count / SHORT_TEXT_WORDS, LENGTH_POWER))


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        F.col("doc_id"),
        limit,
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(sampled, limit), "doc_id"
    )
    return materialize(
        labelled.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each normalised word."""
    normalise = TextNormaliser()
    distinct_words = make_row_udf(
        lambda text: list(set(normalise(text).split())), "array<string>"
    )(F.col("text"))
    words = examples.select(F.explode_outer(distinct_words).alias("word"), "toxic")
    words = words.filter(F.length("word") <= MAX_TERM_LENGTH)
    return words.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )


def _fit_calibration(
    examples: DataFrame, l2_penalty: float = 0.01
) -> tuple[float, float]:
    """Fit a ridge logistic regression of ``toxic`` on ``strength`` from their histogram and return (bias, slope)."""
    histogram = examples.groupBy(F.round("strength", 3), "toxic").count().collect()
    strength, toxic, count = np.array(sorted(histogram), float).T
    features, coefs = np.stack([np.ones_like(strength), strength]), np.zeros(2)

    def loss(weights: np.ndarray) -> float:
        return (
            count @ np.logaddexp(0, (1 - 2 * toxic) * (weights @ features))
            + l2_penalty * weights @ weights / 2
        )

    for _ in range(50):
        probs = _logistic(coefs @ features)
        hessian = features * (
            count * probs * (1 - probs)
        ) @ features.T + l2_penalty * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features @ (count * (probs - toxic)) + l2_penalty * coefs
        )
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
    return coefs[0].item(), max(coefs[1].item(), 0.0)


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability)).item()


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
