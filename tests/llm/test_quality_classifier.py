import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphmill.llm import chain_crf
from glyphmill.llm.corpus import in_fold, read_corpus
from glyphmill.llm.quality_classifier import score_quality, train_line_model
from glyphmill.llm.queries import line_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

RANDOM = np.random.default_rng(0)
OFFSETS = np.array([0, 0, 1, 6, 6, 9])
FEATURES = RANDOM.normal(size=(9, 3))
PARAMETERS = RANDOM.normal(size=4)
LABELS = RANDOM.random(9) < 0.5


def enumerate_labellings(parameters, start, end):
    labellings = np.array(list(product([0, 1], repeat=end - start)))
    scores = labellings @ FEATURES[start:end] @ parameters[:-1]
    potentials = np.exp(
        scores + parameters[-1] * (np.diff(labellings) == 0).sum(axis=1)
    )
    return labellings, potentials / potentials.sum()


def loss_by_enumeration(parameters):
    losses = []
    for start, end in pairwise(np.unique(OFFSETS)):
        labellings, probabilities = enumerate_labellings(parameters, start, end)
        (likelihood,) = probabilities[(labellings == LABELS[start:end]).all(axis=1)]
        losses.append(-np.log(likelihood) / (end - start))
    return np.mean(losses)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_marginals_match_brute_force():
    chains = (
        enumerate_labellings(PARAMETERS, *bounds)
        for bounds in pairwise(np.unique(OFFSETS))
    )
    expected = np.concatenate(
        [probabilities @ labellings for labellings, probabilities in chains]
    )
    assert chain_crf.marginals(PARAMETERS, FEATURES, OFFSETS) == pytest.approx(expected)


def test_loss_and_gradient_match_brute_force():
    loss, gradient = chain_crf.loss_and_gradient(PARAMETERS, FEATURES, OFFSETS, LABELS)
    assert loss == pytest.approx(loss_by_enumeration(PARAMETERS))
    numerical_gradient = [
        (loss_by_enumeration(PARAMETERS + step) - loss) / 1e-7
        for step in 1e-7 * np.eye(4)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_predicts_held_out_labels_without_leakage(spark, delivered, tmp_path):
    result = collect_by_id(line_quality(spark, delivered))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in result.items()
    )
    labels = read_corpus(spark, delivered, "labels")
    held_out = labels.filter(in_fold(3, 1)).collect()
    assert (
        np.mean([result[row.doc_id].predicted == row.quality for row in held_out])
        > 0.97
    )

    flipped = F.when(in_fold(3, 1), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, delivered).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(line_quality(spark, str(tmp_path))) == result


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    clean_texts = [generate_text(seed, 90) for seed in range(40)]
    noisy_texts = [
        generate_text(seed, 90).replace(" ", "### ") for seed in range(40, 80)
    ]
    rows = [(i, int(i < 40)) for i in range(80)] + [
        (0, None),
        (1, 1),
        (80, 1),
        (999, 0),
    ]
    docs = make_documents(spark, [*clean_texts, *noisy_texts, None])
    model = train_line_model(
        docs, make_labels(spark, rows), max_labelled=70, max_lines=200
    )

    mixed_text = (
        f"{generate_text(90, 270)}\n \n{generate_text(91, 270).replace(' ', '### ')}"
    )
    texts = [mixed_text, generate_text(92, 100_000), *EDGE_CASE_TEXTS, "twice", "twice"]
    docs = make_documents(
        spark, [*texts, "no id"], [*range(len(texts) - 1), len(texts) - 2, None]
    )
    rows = sorted(score_quality(docs, model).collect())
    assert [score > 0.5 for score in rows[0].line_scores] == [True] * 10 + [False] * 10
    lengths = [len(line) for line in mixed_text.split("\n") if line.strip()]
    assert rows[0].score == pytest.approx(
        np.average(rows[0].line_scores, weights=lengths)
    )
    assert rows[1].score > 0.9 and [row[1:] for row in rows[2:5]] == [(0, [])] * 3
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)


def test_handles_empty_input(spark):
    model = train_line_model(make_documents(spark, []), make_labels(spark, []))
    assert score_quality(make_documents(spark, []), model).count() == 0
    assert (
        score_quality(make_documents(spark, ["any\nthing"]), model).first().score == 0.5
    )
