"""From raw documents to training sequences: filter toxicity, drop exact and near copies, redact and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns. Null texts are treated as empty, long
texts are not truncated, repeated rows count as duplicates, and empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.exact_dedup import drop_exact_duplicates
from tillcast.llm.packing import pack_documents
from tillcast.llm.pii import redact_pii
from tillcast.llm.queries import read_documents, read_table
from tillcast.llm.simhash import drop_near_copies
from tillcast.llm.toxicity import drop_toxic, train_lexicon
from tillcast.session import build_session, prefer_small_batches
from tillcast.sources.locations import Location, scratch_folder, unique_name

# Executors are reused across stages and retain the memory each allocates, so keep batches and the word cache small.
CACHED_WORDS = 80_000


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the ``labels`` table. If that table is empty, keep all rows."""
    prefer_small_batches(spark)
    return drop_toxic(docs, train_lexicon(docs, read_table(spark, sf_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words form a single cluster."""
    prefer_small_batches(spark)
    return drop_near_copies(docs)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No rows are dropped, and null texts stay null."""
    prefer_small_batches(spark)
    return redact_pii(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids``, checksum and position. Empty or null text yields one token."""
    prefer_small_batches(spark)
    pieces = pack_documents(docs, cached_words=CACHED_WORDS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage to read.

    Each stage writes to its own directory under ``work_dir``, which defaults to shared scratch space. Rerunning with
    the same ``work_dir`` resumes after the last completed stage.
    """
    work_root = Location(spark, work_dir or scratch_folder(spark, "pipeline"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not (work_root / name).exists():
            staging_dir = work_root / unique_name(f"_staging/{name}")
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.publish_as(work_root / name)
        docs = spark.read.parquet((work_root / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "work_dir",
        help="where each stage's result is kept; the last is in the folder packing",
    )
    options = parser.parse_args()
    run_pipeline(build_session(), options.inputs, options.work_dir)
