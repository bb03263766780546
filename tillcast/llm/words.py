"""Word tokenization, exact token counts and add-one smoothed unigram scoring for language models."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.lookups import (
    KEY_TYPE,
    document_key,
    materialize_with_row_ids,
    materialize_and_free_shuffles,
)
from tillcast.llm.texts import (
    SLICE_BYTES,
    Batches,
    unflatten_lists,
    sizes_to_offsets,
    rebatch,
    text_or_empty,
)
from tillcast.session import prefer_small_batches

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: ``codes`` index into ``words``, and ``offsets`` delimit texts."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.codes], self.offsets[:-1])


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase A-Z, split on ASCII whitespace and append ``END`` to each text."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    parts = split_texts.flatten()
    is_word = pc.not_equal(parts, "")
    encoded = parts.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        split_texts.offsets.to_numpy()
    ]
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary))
    return Tokens(
        pa.concat_arrays([encoded.dictionary, pa.array([END])]),
        codes,
        offsets + np.arange(len(offsets)),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of ``word`` and ``occurrences``, with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    size: int

    @property
    def add_one_total(self) -> int:
        """The add-one smoothing denominator: total tokens, plus one per distinct word and one for the unknown word."""
        return self.tokens + self.size + 1


def count_words(docs: DataFrame) -> Vocabulary:
    """Count all tokens in the documents, including ``END``. Tasks pre-aggregate their counts before the shuffle."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in rebatch(batches, limit=2 * SLICE_BYTES):
            tokens = tokenize(batch["text"])
            yield pa.record_batch(
                {"word": tokens.words, "occurrences": np.bincount(tokens.codes)}
            )

    prefer_small_batches(docs.sparkSession)
    partial = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_tokens, "word string, occurrences long"
    )
    counts = materialize_and_free_shuffles(
        partial.groupBy("word").agg(F.sum("occurrences").alias("occurrences")),
        "vocabulary",
    )
    token_count, vocab_size = counts.agg(F.sum("occurrences"), F.count("*")).first()
    return Vocabulary(counts, token_count or 0, vocab_size)


def unigram_scores(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_words: int = 500_000
) -> DataFrame:
    """Return each row's document ``key``, in-vocabulary token count ``n_known`` and add-one log10 ``base_score``.

    Up to ``broadcast_words`` of the most frequent words of at most 64 bytes are broadcast for a map-side lookup. All
    other words go through a join, so the result is exact for any vocabulary size.
    """
    short_words = vocabulary.counts.filter(F.octet_length("word") <= 64)
    frequent_words = short_words.filter(
        F.col("occurrences") > _count_threshold(short_words, broadcast_words)
    )
    counts_broadcast = docs.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow()
    )

    def score_frequent_words(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            tokens = tokenize(batch["text"])
            counts = _lookup_word_counts(tokens.words, counts_broadcast.value)
            is_rare = (counts == 0)[tokens.codes]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_tokens": np.diff(tokens.offsets),
                    "known": tokens.sum_by_text(np.sign(counts)),
                    "gain": tokens.sum_by_text(np.log10(counts + 1)),
                    "rare": unflatten_lists(
                        tokens.words.take(tokens.codes[is_rare]),
                        sizes_to_offsets(is_rare)[tokens.offsets],
                    ),
                }
            )

    prefer_small_batches(docs.sparkSession)
    schema = (
        f"key {KEY_TYPE}, n_tokens long, known long, gain double, rare array<string>"
    )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    partial_scores = materialize_with_row_ids(
        texts.mapInArrow(score_frequent_words, schema), "unigram_scores"
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("occurrences") + 1)).alias("rare_gain"),
        )
    )
    log_denominator = F.col("n_tokens") * F.log10(F.lit(vocabulary.add_one_total))
    return partial_scores.join(rare_scores, "row", "left").select(
        "key",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        (F.col("gain") + F.zeroifnull("rare_gain") - log_denominator).alias(
            "base_score"
        ),
    )


def _lookup_word_counts(words: pa.Array, counts: pa.Table) -> np.ndarray:
    """Look up counts for distinct ``words``, defaulting to 0. The hash table is built on ``words``, the smaller side."""
    indices = pc.index_in(counts["word"].cast(pa.string()), words)
    word_counts = np.zeros(len(words), np.int64)
    word_counts[indices.drop_null().to_numpy()] = (
        counts["occurrences"].filter(indices.is_valid()).to_numpy()
    )
    return word_counts


def _count_threshold(counts: DataFrame, max_words: int) -> int:
    """Return the smallest count exceeded by at most ``max_words`` words.

    The histogram is safe to collect because N tokens have fewer than sqrt(2 N) distinct counts.
    """
    for occurrences, num_words in sorted(
        counts.groupBy("occurrences").count().collect(), reverse=True
    ):
        max_words -= num_words
        if max_words < 0:
            return occurrences
    return 0
