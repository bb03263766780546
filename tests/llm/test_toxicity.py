"""Tests for toxicity lexicon matching, scoring and training. The insults are synthetic test data."""

import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    LABELS_SCHEMA,
    sort_nulls_first,
    create_docs_from_texts,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tillcast.llm.lexicon import TermMatcher
from tillcast.llm.queries import toxicity_scores
from tillcast.llm.toxicity import Lexicon, drop_toxic, train_lexicon, with_toxicity

TERMS = ["idiot", "loser", "trash", "shut up", "moron", "тупой"]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("You IDIOT! Idiot, idiot.", ["idiot"] * 3),
        (
            "1d10t l0$3r 1oser tr@5h id!ot",
            ["idiot", "loser", "loser", "trash", "idiot"],
        ),
        ("іdіοt ＬＯＳＥＲ tra\u200bsh 𝐢𝐝𝐢𝐨𝐭", ["idiot", "loser", "trash", "idiot"]),
        ("shut \n- up", ["shut up"]),
        ("MOROΝ Тупой", ["moron", "тупой"]),
        ("idiotic closer trashy", []),
        ("take out the trash, you trash, into the tr4sh can", ["trash"]),
        ("loser trash can loser", ["loser", "loser"]),
        ("", []),
    ],
)
def test_matches_whole_terms_despite_obfuscation_and_skips_allowlisted_phrases(
    text, found
):
    term_indices, _ = TermMatcher(TERMS, ["trash can", "take out the trash"]).find(text)
    assert [TERMS[index] for index in term_indices] == found


def test_scores_increase_with_term_weight_and_decrease_with_length(spark):
    texts = [
        "idiot",
        "loser",
        "idiot " + generate_text(0, 5000),
        generate_text(0),
        "",
        None,
    ]
    docs = create_docs_from_texts(spark, texts)
    lexicon = Lexicon({"idiot": 1.0, "loser": 0.5})
    _, scores, word_counts = zip(
        *collect_sorted_rows(with_toxicity(docs, lexicon), "doc_id", "score", "n_words")
    )
    assert (
        1
        > scores[0]
        > 0.7
        > scores[1]
        > scores[2]
        > scores[3]
        == scores[4]
        == scores[5]
        > 0
    )
    assert word_counts == (1, 1, 5001, 60, 0, 0)
    assert collect_sorted_rows(drop_toxic(docs, lexicon)) == list(enumerate(texts))[1:]


def test_holdout_meets_precision_and_recall_targets_without_label_leakage(
    spark, larger_sample, tmp_path
):
    labels = dict(read_rows(larger_sample, "labels", LABELS_SCHEMA.names))
    result = collect_sorted_rows(toxicity_scores(spark, larger_sample))
    holdout_predictions = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted, *_ in result
        if is_held_out and doc_id in labels
    }
    true_positives = sum(
        predicted and labels[doc_id]
        for doc_id, predicted in holdout_predictions.items()
    )
    assert true_positives >= 0.9 * sum(
        holdout_predictions.values()
    ) and true_positives >= 0.7 * sum(labels[doc_id] for doc_id in holdout_predictions)

    flipped_labels = [
        (doc_id, 1 - label if doc_id in holdout_predictions else label)
        for doc_id, label in labels.items()
    ]
    assert (
        collect_sorted_rows(
            toxicity_scores(
                spark, write_corpus(tmp_path, read_rows(larger_sample), flipped_labels)
            )
        )
        == result
    )


def test_toxic_near_duplicates_do_not_bias_lexicon_against_benign_words(spark):
    clean_texts = [generate_text(seed, 80) for seed in range(400)]
    toxic_texts = [f"{generate_text(seed, 80)} dolt oaf" for seed in range(400, 440)]
    near_duplicates = [
        f"{generate_text(999, 300)} dolt oaf {generate_text(seed, 3)}"
        for seed in range(220)
    ]
    labels_df = spark.createDataFrame(
        table([(doc_id, int(doc_id >= 400)) for doc_id in range(660)], LABELS_SCHEMA)
    )
    lexicon = train_lexicon(
        create_docs_from_texts(spark, clean_texts + toxic_texts + near_duplicates),
        labels_df,
    )
    unseen_texts = [
        generate_text(seed, 80) + " d0lt 0af" * (seed % 2) for seed in range(1000, 1100)
    ]
    predictions = collect_sorted_rows(
        with_toxicity(create_docs_from_texts(spark, unseen_texts), lexicon),
        "doc_id",
        "predicted",
    )
    assert sum(predicted != doc_id % 2 for doc_id, predicted in predictions) <= 2


def test_every_row_is_scored_regardless_of_labels(spark, corpus):
    rows = collect_sorted_rows(
        toxicity_scores(spark, corpus), "doc_id", "score", "predicted"
    )
    assert [row[0] for row in rows] == [
        row[0] for row in sort_nulls_first(read_rows(corpus))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in rows
    )


def test_single_class_training_flags_nothing_as_toxic(spark):
    docs = create_docs_from_texts(spark, [generate_text(0), generate_text(1)])
    lexicon = train_lexicon(
        docs, spark.createDataFrame(table([(0, 1), (1, 1)], LABELS_SCHEMA))
    )
    assert drop_toxic(docs, lexicon).count() == 2
