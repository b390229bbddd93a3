"""Tests for the toxicity classifier. The abusive terms and surrounding text are synthetic."""

import random

import numpy as np
import pytest

from airledger.llm import queries, toxicity
from airledger.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import collect_sorted_rows, get_sample_data_dir

LABELS_SCHEMA = "doc_id long, insult int, threat int"
NEUTRAL_WORDS = words(0, 400).split()


def make_labelled_example(doc_id):
    rng = random.Random(doc_id)
    is_insult = doc_id % 3 == 0
    is_threat = doc_id % 4 == 0
    tokens = rng.choices(NEUTRAL_WORDS, k=rng.randint(20, 200))
    tokens += [f"“Zurx{words(doc_id + n, 1)}”" for n in range(2 * is_insult)] + [
        "wyvut,",
        "QUZZY!",
    ] * is_threat
    rng.shuffle(tokens)
    return doc_id, " ".join(tokens), int(is_insult), int(is_threat)


def train_classifier(spark, rows, **options):
    labels_df = create_small_df(
        spark, [(row[0], *row[2:]) for row in rows], LABELS_SCHEMA
    )
    return toxicity.train_chain(
        make_documents_df(spark, [row[:2] for row in rows]),
        labels_df,
        ["insult", "threat"],
        **options,
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_cases = [(doc_id, text, None, 0) for doc_id, text in EDGE_CASE_ROWS]
    return train_classifier(
        spark, [make_labelled_example(doc_id) for doc_id in range(300)] + edge_cases
    )


def test_holdout_accuracy_per_category(spark, chain):
    holdout = [make_labelled_example(doc_id) for doc_id in range(300, 600)]
    scored_rows = collect_sorted_rows(
        toxicity.score_toxicity(
            make_documents_df(spark, [row[:2] for row in holdout]), chain, ["threat"]
        )
    )
    assert [(row[1], row[2] > 0.5, row[3] > 0.5) for row in scored_rows] == [
        (row[3], *row[2:]) for row in holdout
    ]


def test_drop_toxic_keeps_edge_cases_and_does_not_truncate_long_text(spark, chain):
    input_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, words(1, 150_000) + " wyvut quzzy")]
    )
    filtered_df = toxicity.drop_toxic(input_df, chain, ["insult", "threat"])
    assert filtered_df.columns == input_df.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(make_documents_df(spark, EDGE_CASE_ROWS))
    assert (
        toxicity.drop_toxic(make_documents_df(spark, []), chain, ["insult"]).count()
        == 0
    )


def test_sparsely_labelled_category_uses_previous_category_prediction(spark):
    # Each insult term appears in only one labelled threat, too few to pass feature selection.
    insults = words(7, 40, "stuvwxyz").split()
    rows = [
        (
            n,
            make_labelled_example(1 + 12 * n)[1] + f" {insults[n // 2 % 40]}" * (n % 2),
            n % 2,
            n % 2 if n < 80 else None,
        )
        for n in range(2000)
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, [row[:2] for row in rows[80:]]),
        train_classifier(spark, rows),
        ["threat"],
    )
    assert (
        np.mean([row.rejected == row.doc_id % 2 for row in scored_df.collect()]) > 0.97
    )


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    # The labels are random, so a model can only fit them by memorizing the training set.
    monkeypatch.setattr(toxicity, "_MIN_EVIDENCE", 0)
    rows = [
        (n, words(n, 3), (label := random.Random(-n - 1000).randrange(2)), label)
        for n in range(300)
    ]
    upstream_probs = []
    build_features = toxicity._features
    monkeypatch.setattr(
        toxicity,
        "_features",
        lambda *args: upstream_probs.extend(args[2]) or build_features(*args),
    )
    train_classifier(spark, rows, l1=0)
    assert len(upstream_probs) == 1 and np.mean(upstream_probs[0] > 0.9) < 0.1


def test_classifier_trained_without_labels_rejects_nothing(spark):
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, [(1, "wyvut")]),
        train_classifier(spark, []),
        ["threat"],
    )
    assert collect_sorted_rows(scored_df) == [(1, False, 0.5, 0.5)]


def test_holdout_precision_and_recall_on_sample_data(spark):
    documents_df, labels_df = (
        queries.read(spark, get_sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 4 > 0").selectExpr(
        "*", "quality = 0 AS junk"
    )
    scored_df = toxicity.score_toxicity(
        documents_df,
        toxicity.train_chain(documents_df, train_labels_df, ["junk", "toxic"]),
        ["toxic"],
    )
    holdout_df = scored_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").select(
        "rejected", "toxic", "quality"
    )
    is_rejected, is_toxic, is_prose = np.array(holdout_df.collect()).T
    assert (is_rejected & is_toxic).sum() > 0.95 * is_rejected.sum()
    # Junk documents can be labelled toxic without containing readable abuse, so measure recall on prose only.
    assert (is_rejected & is_toxic & is_prose).sum() > 0.95 * (
        is_toxic & is_prose
    ).sum()


def test_report_covers_all_documents(spark):
    verdicts = dict(
        queries.toxicity_verdicts(spark, get_sample_data_dir("sf0.01"))
        .select("doc_id", "rejected")
        .collect()
    )
    assert len(verdicts) == len(read_sample_rows("documents", "doc_id", scale="sf0.01"))
    labels = read_sample_rows("labels", "doc_id", "toxic", scale="sf0.01")
    assert np.mean([verdicts[doc_id] == is_toxic for doc_id, is_toxic in labels]) > 0.97
