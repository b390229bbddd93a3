import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from airledger.llm import queries
from airledger.llm.linear import SparseRows, fit_logistic
from airledger.llm.url_filter import classify_urls, train_url_classifier
from airledger.runtime import create_small_df
from tests.llm.corpus import read_sample_rows, words
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
CASES = [
    (
        "https://WWW.Example.COM/en/A?x=/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/1",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/fr/a://b.com/", "net", "/fr/a://b.com/", "net/fr/", "block"),
    ("http://É.net/es/\n#", "É.net", "/es/\n", "net/es/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://a.net/ES/", "a.net", "/ES/", None, "allow"),
    (
        "http://a.org/" + "long/" * 80_000,
        "a.org",
        "/" + "long/" * 80_000,
        None,
        "allow",
    ),
    ("a.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_url(seed):
    rng = random.Random(seed)
    host, path = words(seed, 2).split()
    if seed % 3 == 0:
        host, path = rng.choice(
            [(f"{host}casino{seed}", path), (host, f"{path}/free-pills")]
        )
    return f"https://{host}.example/{path}", seed % 3 == 0


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_small_df(
        spark, [(None, case[0]) for case in CASES], "page_id long, url string"
    )
    untrained_model = train_url_classifier(
        create_small_df(spark, [], LABELLED_URLS_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df.withColumns({"host": lit("mine"), "fit": lit(1)}),
        queries.URL_RULES,
        untrained_model,
    )
    assert_same_rows(
        collect_sorted_rows(classified_df), [(None, *case[1:], 0.5) for case in CASES]
    )
    assert classify_urls(pages_df.limit(0), [], untrained_model).count() == 0


def test_holdout_accuracy(spark):
    train_rows = [make_labelled_url(seed) for seed in range(400)] + [
        (None, False),
        ("http://casino.example", None),
    ]
    classifier = train_url_classifier(
        create_small_df(spark, train_rows, LABELLED_URLS_SCHEMA), max_examples=300
    )
    holdout = {page_id: make_labelled_url(page_id) for page_id in range(400, 700)}
    pages_df = create_small_df(
        spark,
        [(page_id, url) for page_id, (url, _) in holdout.items()],
        "page_id long, url string",
    )
    is_correct = [
        (row.verdict == "block") == holdout[row.page_id][1]
        for row in classify_urls(pages_df, [], classifier).collect()
    ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize("l1", [0, 2])
def test_logistic_fit_satisfies_optimality_conditions(l1):
    rng = np.random.default_rng(0)
    dense = rng.random((500, 8)) * (rng.random((500, 8)) < 0.5)
    labels = rng.random(500) < 1 / (1 + np.exp(1 - 4 * dense[:, 0] + 3 * dense[:, 1]))
    features = SparseRows(*np.nonzero(dense), dense[dense > 0], dense.shape)
    model = fit_logistic(features, labels, l1, 0.5)
    gradient = dense.T @ (model.probabilities(features) - labels) + 0.5 * model.weights
    assert (
        np.where(
            model.weights,
            abs(gradient + l1 * np.sign(model.weights)),
            abs(gradient) - l1,
        ).max()
        < 0.1
    )


def test_report_covers_all_pages_and_classifier_agrees_with_rules(spark):
    verdicts = queries.url_verdicts(spark, get_sample_data_dir("sf0.01")).collect()
    assert sorted((row.page_id,) for row in verdicts) == sorted(
        read_sample_rows("pages", "page_id", scale="sf0.01")
    )
    assert all(
        (row.verdict == "block") == (row.block_probability > 0.5)
        for row in verdicts
        if not row.rule
    )
    assert (
        np.mean(
            [
                (row.verdict == "block") == (row.block_probability > 0.5)
                for row in verdicts
                if row.rule
            ]
        )
        > 0.9
    )
