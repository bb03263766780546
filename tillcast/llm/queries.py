"""Jobs that run each corpus operator with its production settings on a folder of Parquet tables.

The jobs report on every document. Large or sensitive outputs are replaced with a digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import pii, secret_scan, spans
from tillcast.llm.exact_dedup import find_exact_duplicates
from tillcast.llm.fuzzy_hash import with_fingerprints
from tillcast.llm.language_model import score_documents, train_language_model
from tillcast.llm.lookups import materialize_and_count
from tillcast.llm.packing import tokenize_and_split, with_placements
from tillcast.llm.piece_transducer import with_piece_ids
from tillcast.llm.sharding import document_size, with_shards
from tillcast.llm.simhash import find_near_duplicates
from tillcast.llm.texts import text_or_empty
from tillcast.llm.toxicity import train_lexicon, with_toxicity
from tillcast.llm.words import unigram_scores
from tillcast.operators.skew import spread

SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents for CPU-intensive jobs. A single file is repartitioned, as it may have only one row group."""
    docs = read_table(spark, folder, "documents")
    return spread(docs) if len(docs.inputFiles()) == 1 else docs


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with an n-gram model trained on six of seven folds, and with an exact unigram baseline."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    baseline = unigram_scores(docs, model.vocabulary).dropDuplicates(["key"])
    return (
        score_documents(docs, model)
        .join(baseline, "key")
        .withColumns(
            {
                "held_out": held_out,
                "train_tokens": F.lit(model.vocabulary.tokens).cast("long"),
            }
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "perplexity",
        )
    )


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and report whether its ids round-trip to the original text."""
    encoded_df = with_piece_ids(read_documents(spark, folder), decode=True)
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a lexicon trained on two thirds of the labels."""
    docs = read_documents(spark, folder)
    held_out = in_fold(1, 3)
    lexicon = train_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored_df = with_toxicity(docs, lexicon)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_words", "terms"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fuzzy hash of every document so that edited versions can be matched later."""
    return with_fingerprints(read_documents(spark, folder)).select(
        "doc_id", "fingerprint"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document without exposing their values."""
    docs = read_documents(spark, folder)
    model = secret_scan.train_secret_model(secret_scan.generate_training_samples(docs))
    return _summarise_findings(
        secret_scan.with_secrets(docs, model), "rule_spans", secret_scan.KINDS[:-1]
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for every document, which row is retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("key")


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the PII in every document without exposing the matched values."""
    return _summarise_findings(
        pii.with_personal_data(read_documents(spark, folder)), "plain_spans", pii.KINDS
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(read_documents(spark, folder))
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    ).drop("key")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, replacing each piece's ids with a checksum."""
    tokenized_df = tokenize_and_split(read_documents(spark, folder))
    pieces, count = materialize_and_count(
        tokenized_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"
    )
    return with_placements(pieces, piece_count=count).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    doc_sizes_df = read_table(spark, folder, "documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    sharded_df = with_shards(
        doc_sizes_df, SHARDS, size=F.col("size"), group=F.col("text_sha256")
    )
    return sharded_df.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    ).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _summarise_findings(
    findings_df: DataFrame, base_spans_col: str, kinds: tuple[str, ...]
) -> DataFrame:
    return findings_df.select(
        "doc_id",
        *(
            spans.count_by_kind(F.col(base_spans_col), kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(F.col(base_spans_col)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
