"""Tests for the corpus pipeline and for column name collisions in all operators. The texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import collect_sorted_rows
from tests.failing import Stop, stop_at
from tests.llm.corpora import create_docs_from_texts, generate_text, write_corpus
from tests.llm.test_packing import load_reference_encoder
from tillcast.llm.__main__ import main
from tillcast.llm.fuzzy_hash import with_fingerprints
from tillcast.llm.language_model import score_documents, train_language_model
from tillcast.llm.piece_transducer import with_decoded_text, with_piece_ids
from tillcast.llm.pii import with_personal_data
from tillcast.llm.queries import read_table
from tillcast.llm.secret_scan import (
    generate_training_samples,
    train_secret_model,
    with_secrets,
)
from tillcast.llm.sharding import with_shards
from tillcast.llm.toxicity import Lexicon, with_toxicity
from tillcast.sources.locations import Location, materialize

CONFLICTING_COLUMNS = """key row kept member document fingerprint sha256 toxic SCORE predicted terms spans ids decoded size shard
slot length start offset sequence_id word value a.b""".split()

# Operators that are not pipeline stages, each paired with the CONFLICTING_COLUMNS it replaces.
OPERATORS = {
    "pieces": (
        lambda docs: with_decoded_text(with_piece_ids(docs)),
        {"ids", "decoded"},
    ),
    "toxicity": (
        lambda docs: with_toxicity(docs, Lexicon({"ka": 1.0})),
        {"SCORE", "predicted", "terms"},
    ),
    "fingerprints": (with_fingerprints, {"fingerprint"}),
    "secrets": (
        lambda docs: with_secrets(
            docs, train_secret_model(generate_training_samples(docs))
        ),
        {"spans"},
    ),
    "personal_data": (with_personal_data, {"spans"}),
    "shards": (lambda docs: with_shards(docs, 2), {"shard", "slot"}),
    "language_model": (
        lambda docs: score_documents(docs, train_language_model(docs)),
        set(CONFLICTING_COLUMNS),
    ),
}


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def iter_stage_results(spark, docs, corpus_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        yield docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100)]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 80)} dolt oaf dolt")
        for doc_id in range(100, 120)
    ]
    duplicate_rows = [
        (200, generate_text(0, 80).replace("ka", "KA")),
        (201, generate_text(201, 3000)),
        (202, generate_text(201, 3000) + " again"),
    ]
    pii_rows = [(300, "write to ann [at] example [dot] org")]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 120, 2)]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + toxic_rows + duplicate_rows + pii_rows, labels
    )
    *stage_dfs, packed_df = iter_stage_results(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    non_toxic, deduped, near_deduped, redacted = (
        dict(collect_sorted_rows(docs)) for docs in stage_dfs
    )

    assert non_toxic == dict(clean_rows + duplicate_rows + pii_rows)
    assert non_toxic.keys() - deduped.keys() == {
        0
    } and deduped.keys() - near_deduped.keys() == {202}
    assert redacted == near_deduped | {300: "write to [EMAIL]"}
    encode = load_reference_encoder()
    token_ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(packed_df, "doc_id", "start", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    assert token_ids_by_doc == {
        doc_id: [*encode(text), 1] for doc_id, text in redacted.items()
    }


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_corpus):
    docs = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    *stage_dfs, packed_df = iter_stage_results(spark, docs, odd_corpus)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    expected_ids = [None, -(2**63), 2, 5, 6, 7, 8, 9, 10, 10, 2**63 - 1]
    assert collect_sorted_rows(stage_dfs[-1], "doc_id", "key", "SCORE") == [
        (doc_id, "mine", "mine") for doc_id in expected_ids
    ]
    assert collect_sorted_rows(packed_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_interrupted_run_resumes_and_empty_corpus_yields_no_rows(
    spark, empty_corpus, tmp_path
):
    with stop_at(Location, "publish_as", call=4), pytest.raises(Stop):
        corpus_pipeline.run_pipeline(spark, empty_corpus, str(tmp_path))
    with stop_at(corpus_pipeline, "drop_near_copies"):
        assert (
            corpus_pipeline.run_pipeline(spark, empty_corpus, str(tmp_path)).collect()
            == []
        )


def test_job_runs_from_cli(spark, sample, tmp_path):
    main(["document_fingerprints", sample, str(tmp_path / "result")])
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == read_table(spark, sample, "documents").count()
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_overwrite_only_their_output_columns(spark, name):
    operator, replaced_columns = OPERATORS[name]
    rows = [
        row.asDict()
        for row in operator(
            with_conflicting_columns(
                create_docs_from_texts(
                    spark, [generate_text(0), generate_text(1), None]
                )
            )
        ).collect()
    ]
    assert len(rows) == 3
    assert all(
        {column for column in CONFLICTING_COLUMNS if row.get(column) != "mine"}
        == replaced_columns
        for row in rows
    )
