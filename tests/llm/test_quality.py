"""Tests for the gradient-boosted trees, their text features and their scores on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from invoice_chaser.llm import quality, queries
from invoice_chaser.llm.boosting import L2_PENALTY, MIN_LEAF_ROWS, fit_trees
from tests.llm.corpus import documents, prose


def test_trees_learn_feature_interaction_and_match_single_row_traversal():
    rows = np.random.default_rng(0).standard_normal((3000, 4))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 1] > -0.3)
    model = fit_trees(
        rows[:2000], labels[:2000], n_trees=80, depth=3, learning_rate=0.3, seed=0
    )
    assert ((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.96

    log_odds = model.prior
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if rows[0, features[node]] > thresholds[node] else 1)
        log_odds += leaves[node - len(features)]
    assert model.probabilities(rows[:1])[0] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


@pytest.mark.parametrize("seed", range(5))
def test_splits_and_leaves_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 12, 400).astype(float)
    labels = rng.random(400) < rng.random(12)[values.astype(int)]
    model = fit_trees(
        values[:, None], labels, n_trees=3, depth=2, learning_rate=0.5, seed=0
    )

    def fit_predict_tree(node_mask, residuals, hessians, depth):
        def score_leaf(mask):
            return residuals[mask].sum() ** 2 / (hessians[mask].sum() + L2_PENALTY)

        splits = [
            (node_mask & (values <= threshold), node_mask & (values > threshold))
            for threshold in range(12)
        ]
        splits = [
            split
            for split in splits
            if depth and min(map(np.sum, split)) >= MIN_LEAF_ROWS
        ]
        best_split = max(
            [(node_mask,), *splits], key=lambda masks: sum(map(score_leaf, masks))
        )
        if len(best_split) == 1:
            return (
                node_mask
                * residuals[node_mask].sum()
                / (hessians[node_mask].sum() + L2_PENALTY)
            )
        return sum(
            fit_predict_tree(mask, residuals, hessians, depth - 1)
            for mask in best_split
        )

    log_odds = np.full(400, model.prior)
    for _ in range(3):
        predicted = 1 / (1 + np.exp(-log_odds))
        log_odds += 0.5 * fit_predict_tree(
            np.ones(400, bool), labels - predicted, predicted * (1 - predicted), 2
        )
    assert model.probabilities(values[:, None]) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_computes_statistics_for_short_text():
    statistics = quality.compute_text_statistics(pa.array(["Go go go go\n42!!", ""]))
    expected = {
        "n_bytes": 16,
        "n_words": 5,
        "upper_case": 1 / 16,
        "words_per_line": 2.5,
        "plain_words": 0.8,
    }
    expected |= {
        "repeated_words": 0.4,
        "repeated_bigrams": 0.2,
        "top_word_repeats": 0.4,
        "word_length": 2.4,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_edge_case_rows_and_labels(spark):
    # The low-quality documents are synthetic: a single repeated word.
    rows = [
        (doc_id, prose(doc_id, 50 + doc_id) if doc_id % 2 else "BUY!! " * (30 + doc_id))
        for doc_id in range(40)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (0, 1),
        (1, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    model = quality.fit_quality_model(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    edge_case_rows = [
        (1, prose(77, 300_000)),
        (None, "SALE!! " * 99),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    long_score, spam_score, *empty_scores = (
        row.score
        for row in quality.score_quality(
            documents(spark, edge_case_rows), model
        ).collect()
    )
    assert (
        spam_score < 0.3 < long_score
        and len(empty_scores) == 3
        and len(set(empty_scores)) == 1
        and 0 <= empty_scores[0] <= 1
    )


def test_held_out_predictions_match_labels(spark, sample_dir):
    scored_df = queries.document_quality(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(labelled_df.groupBy("quality").agg(avg("predicted")).collect())
    assert pass_rates[0] <= 0.1 and pass_rates[1] >= 0.98
