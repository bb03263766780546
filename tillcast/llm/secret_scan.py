"""Secret detection using regex rules and a classifier that separates random strings from ordinary identifiers.

Each class has a character-level Markov model trained on labelled samples. A sufficiently long run of key characters is
flagged when its log-likelihood ratio favours the random class, both per character and in total.
"""

import re
import string
from dataclasses import dataclass
from importlib import import_module

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.lookups import document_key, hash_sample
from tillcast.llm.spans import SPANS_TYPE, Span, find_uncovered
from tillcast.llm.texts import (
    sizes_to_offsets,
    make_row_udf,
    text_or_empty,
    with_struct_fields,
)

# Span kinds, in tie-break order for spans with the same start. The last kind is produced by the models.
KINDS = ("assign", "access", "hex", "random")

MIN_ASSIGNED_LENGTH = 6
MIN_CANDIDATE_LENGTH = 16

# Interpolation weight of the character-class model, which keeps foreign-language words from looking random.
CHAR_CLASS_WEIGHT = 0.1

# Modules whose attribute names serve as examples of real identifiers.
STANDARD_MODULES = """argparse ast builtins calendar configparser datetime decimal email.message http.client inspect
ipaddress json logging pathlib random tarfile threading typing unittest urllib.request xml.dom.minidom""".split()

_ASSIGNMENT = re.compile(
    r"""(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f][0-9a-f]{23,}"),
}
_CANDIDATE = re.compile(
    f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH},}}={{0,2}}"
)

# The model alphabet. The first symbol represents both start-of-string padding and any unknown character.
_ALPHABET = " " + string.ascii_letters + string.digits + "+/_-="
_BYTE_TO_SYMBOL = np.array(
    [max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)], np.uint8
)
_SYMBOL_TO_CHAR_CLASS = np.array(
    [char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in _ALPHABET]
)


@dataclass(frozen=True)
class SecretModel:
    """Trigram classifier, where ``log_ratios[a, b, c]`` is log2 P(c | a b, random) - log2 P(c | a b, ordinary)."""

    log_ratios: np.ndarray
    min_bits_per_char: float = 1.0
    min_bits: float = 30.0

    def bits(self, values: list[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each string, in bits."""
        symbols = _symbols("".join(f"  {value}" for value in values))
        prefix_sums = np.append(
            0,
            self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].cumsum(
                dtype=float
            ),
        )
        offsets = sizes_to_offsets([len(value) + 2 for value in values])
        return prefix_sums[offsets[1:] - 2] - prefix_sums[offsets[:-1]]

    def find(self, text: str) -> list[Span]:
        matches = list(_CANDIDATE.finditer(text))
        scores = self.bits([match[0] for match in matches]).tolist() if matches else []
        return [
            ("random", *match.span())
            for match, bits in zip(matches, scores)
            if bits >= max(self.min_bits, self.min_bits_per_char * len(match[0]))
        ]


def with_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``rule_spans`` (rule matches) and ``spans`` (rule matches plus random strings that no rule covers).

    Both arrays are sorted by start, then in ``KINDS`` order, and are empty for empty or null text.

    Texts are never truncated. Each input row, including duplicates, produces one output row. Output columns overwrite
    existing columns with the same names.
    """

    def scan(text: str) -> tuple[list[Span], list[Span]]:
        rule_matches = rule_spans(text)
        return rule_matches, _sort_spans(
            rule_matches + find_uncovered(model.find(text), rule_matches)
        )

    scan_result = make_row_udf(scan, f"rule_spans {SPANS_TYPE}, spans {SPANS_TYPE}")(
        text_or_empty()
    )
    return with_struct_fields(docs, scan_result, "rule_spans", "spans")


def rule_spans(text: str) -> list[Span]:
    """Find assignments to names such as ``password`` (name included), access key IDs and long hexadecimal strings."""
    matches_by_kind = {
        kind: pattern.finditer(text) for kind, pattern in _KEY_PATTERNS.items()
    }
    matches_by_kind["assign"] = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_LENGTH
    )
    return _sort_spans(
        [
            (kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ]
    )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models on the ``value`` and ``is_random`` columns, ignoring rows where either is null.

    Only character trigram counts (at most 2 x 68 ** 3) are collected to the driver. If either class has no samples,
    the model detects nothing.
    """
    padded = F.concat(F.lit("  "), F.regexp_replace("value", "[^A-Za-z0-9+/_=-]", " "))
    trigrams = F.explode(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1))
    labelled = samples.select(
        "value", F.col("is_random").cast("boolean").cast("int").alias("label")
    ).dropna()
    table = (
        labelled.select("label", trigrams.alias("triple"))
        .groupBy("label", "triple")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    symbols = _symbols("".join(table["triple"].to_pylist())).reshape(-1, 3)
    counts[table["label"].to_numpy(), *symbols.T] = table["count"].to_numpy()
    ordinary, random = counts
    log_ratios = np.log2(_fit_markov_model(random) / _fit_markov_model(ordinary)) * (
        ordinary.any() and random.any()
    )
    return SecretModel(log_ratios.astype(np.float32))


def generate_training_samples(
    docs: DataFrame, max_documents: int = 2000, max_samples: int = 30_000
) -> DataFrame:
    """Generate up to ``max_samples`` labelled samples per class from at most ``max_documents`` unlabelled documents.

    Ordinary identifiers are phrases from the corpus and from Python standard library names, formatted in common naming
    conventions. Random strings are digests of the same phrases in common key encodings. All choices are hash-based.
    """
    sampled_docs = hash_sample(
        docs.select("doc_id", "text"), document_key(), max_documents
    )
    matches = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"(?U)\b[a-z]{1,40}(?: [a-z]{1,40}){0,2}\b"), 0
    )
    stdlib_names = pa.table({"phrase": _get_stdlib_names()})[: max_samples // 2]
    doc_phrases = (
        sampled_docs.select(F.explode(matches).alias("phrase"))
        .distinct()
        .orderBy(F.xxhash64("phrase"))
    )
    phrases = doc_phrases.limit(max_samples - len(stdlib_names)).union(
        docs.sparkSession.createDataFrame(stdlib_names)
    )
    pair = [
        F.lit(False),
        _generate_identifier(F.col("phrase")),
        F.lit(True),
        _generate_random_string(F.col("phrase")),
    ]
    return phrases.select(F.stack(F.lit(2), *pair).alias("is_random", "value"))


def _get_stdlib_names() -> list[str]:
    """Return the multi-word names in ``STANDARD_MODULES`` and their classes as lowercase, space-separated phrases."""
    modules = [import_module(name) for name in STANDARD_MODULES]
    scopes = [
        *modules,
        *(
            value
            for module in modules
            for value in vars(module).values()
            if isinstance(value, type)
        ),
    ]
    split_names = (
        re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        for scope in scopes
        for name in vars(scope)
    )
    return sorted({" ".join(parts).lower() for parts in split_names if len(parts) > 1})


def _generate_identifier(phrase: Column) -> Column:
    snake = F.translate(phrase, " ", "_")
    pascal = F.translate(F.initcap(phrase), " ", "")
    camel = F.concat(F.left(phrase, F.lit(1)), F.substr(pascal, F.lit(2)))
    name = _choose_by_hash(
        F.xxhash64(phrase, F.lit("style")),
        *(F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
        *(
            pascal,
            camel,
            F.upper(snake),
            F.upper(pascal),
            F.translate(F.initcap(phrase), " ", "_"),
        ),
    )
    number, digit = (
        F.pmod(F.xxhash64(phrase, F.lit(limit)), F.lit(limit)).cast("string")
        for limit in (3000, 10)
    )
    suffixes = [F.lit("")] * 6 + [
        digit,
        number,
        F.concat(F.lit("_v"), digit),
        F.concat(F.lit("-"), number),
    ]
    return F.concat(
        name, _choose_by_hash(F.xxhash64(phrase, F.lit("ending")), *suffixes)
    )


def _generate_random_string(seed: Column) -> Column:
    base64 = F.base64(F.unhex(F.sha2(seed, 256)))
    base62 = F.translate(base64, "+/=", "")
    encodings = [
        base64,
        F.translate(base64, "+/=", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    return _choose_by_hash(
        F.xxhash64(seed, F.lit("alphabet")),
        *encodings,
        F.md5(seed),
        F.upper(F.md5(seed)),
    )


def _choose_by_hash(hash_value: Column, *options: Column) -> Column:
    return F.array(*options)[F.pmod(hash_value, F.lit(len(options)))]


def _fit_markov_model(counts: np.ndarray) -> np.ndarray:
    """Estimate P(c | a b), interpolated with a character-class model (lowercase, uppercase, digit, other)."""
    one_hot = np.eye(_SYMBOL_TO_CHAR_CLASS.max() + 1)[_SYMBOL_TO_CHAR_CLASS]
    class_probs = _witten_bell_probabilities(
        np.einsum("abc,ax,by,cz->xyz", counts, one_hot, one_hot, one_hot, optimize=True)
    )
    backoff_probs = (class_probs / one_hot.sum(axis=0))[
        np.ix_(_SYMBOL_TO_CHAR_CLASS, _SYMBOL_TO_CHAR_CLASS, _SYMBOL_TO_CHAR_CLASS)
    ]
    return (1 - CHAR_CLASS_WEIGHT) * _witten_bell_probabilities(
        counts
    ) + CHAR_CLASS_WEIGHT * backoff_probs


def _witten_bell_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | context) using Witten-Bell interpolation, backing off to a uniform distribution."""
    lower_order = (
        _witten_bell_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    distinct_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + distinct_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + distinct_successors
    )


def _symbols(text: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
