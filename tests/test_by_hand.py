"""Check reports against hand-computed results on small inputs."""

import hashlib
import math
from functools import partial

import pytest

from glyphmill.plans import enlargement, evaluation, files, preparation, shard_reports
from tests import builders
from tests.builders import (
    TINY_IMAGE_FILE,
    TINY_LABEL_FILE,
    make_label_file,
    march_timestamp,
    make_raw_pair,
)

# Loss for a correct and an incorrect prediction when the only nonzero weight is a class bias of 2.
HIT = math.log(math.e**2 + 9) - 2
MISS = math.log(math.e**2 + 9)


def network(n_inputs, nonzero):
    """Build weight rows for a network with one hidden unit; unspecified weights default to 0."""
    return [
        (*row[:3], nonzero.get(row[:3], 0.0))
        for row in builders.weight_rows(n_inputs, 1, 0)
    ]


def make_shard_model(run_id, round_no, shard_no, bias, attempt=0):
    """Build rows for a shard model whose only nonzero weight is the bias for class 7."""
    rows = network(6, {(2, -1, 7): bias})
    return [
        (run_id, round_no, shard_no, attempt, *row, march_timestamp(1)) for row in rows
    ]


def loss_on_tiny_pair(bias):
    """Return the mean loss for a class 7 bias, given that one of the pair's three labels is 7."""
    return math.log(math.exp(bias) + 9) - bias / 3


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    doubled_images = builders.make_image_file(builders.TINY_PIXELS * 2, (2, 3))
    idx_files = {
        **make_raw_pair("/a/t10k", TINY_IMAGE_FILE, TINY_LABEL_FILE),
        **make_raw_pair("/a/train", TINY_IMAGE_FILE, make_label_file([1, 10, 255])),
        **make_raw_pair(
            "/a/train", TINY_IMAGE_FILE, make_label_file([1, 10, 255]), "-1"
        ),
        **make_raw_pair(
            "/a/train", doubled_images, make_label_file([2, 10, 255] * 2), "-2"
        ),
        **make_raw_pair(
            "/a/train", doubled_images, make_label_file([1, 10, 255] * 2), "-3"
        ),
        **make_raw_pair("/a/train", doubled_images, TINY_LABEL_FILE, "-4"),
        **make_raw_pair("/b/train", doubled_images, make_label_file([0] * 6), "-2"),
        **make_raw_pair("/b/train", TINY_IMAGE_FILE[:-1], b""),
        "/b/t10k-images-idx3-ubyte": TINY_IMAGE_FILE,
    }
    images, labels = make_raw_pair("/a/t10k", b"", b"")
    requests = [
        (0, images, labels),
        (1, images, labels),
        (1_431_655_766, images, labels),
    ]
    requests += [(-1, images, labels), (-1, None, labels), (2, labels, images)]
    labels_by_id = {
        1: 3,
        2: 3,
        9: 5,
        4: 5,
        5: 0,
        50: 9,
        10: 1,
        20: 1,
        25: 77,
        30: 1,
        40: 2,
    }
    tables = {
        "idx_files": builders.file_rows(idx_files),
        "enlarge_requests": [
            (k, *request, march_timestamp(1)) for k, request in enumerate(requests)
        ],
        "train_runs": [
            (run, "/a", None, None, 3 - run, 6, 1, march_timestamp(1)) for run in (1, 2)
        ],
        "shard_weights": [
            *make_shard_model(1, 1, 0, -1.0) * 2,
            *make_shard_model(1, 1, 1, 1.0),
            *make_shard_model(1, 2, 0, 9.0),
            *make_shard_model(1, 2, 1, 9.0),
            *make_shard_model(1, 2, 1, 9.0, attempt=1)[:-1],
            *make_shard_model(1, 3, 0, 1.0),
            *make_shard_model(1, 3, 1, 9.0),
            *make_shard_model(1, 3, 1, 5.0, attempt=1),
            *make_shard_model(1, 4, 2, 1.0),
            *make_shard_model(2, 1, 0, -2.0),
        ],
        "images": [
            (k, 1, "test" if k < 10 else "train", [0] * 784, march_timestamp(1))
            for k in labels_by_id
        ]
        * 2,
        "image_labels": [
            (k, label, march_timestamp(1)) for k, label in labels_by_id.items()
        ],
        "model_weights": [("current", *row) for row in network(784, {(2, -1, 3): 2.0})]
        + [("tied", *row) for row in network(784, {})],
    }
    return builders.write_tables(tmp_path_factory.mktemp("by-hand"), tables)


@pytest.fixture
def assert_rows(spark, data):
    def check(job, expected, where="true"):
        assert sorted(job(spark, data).filter(where).collect()) == list(
            map(pytest.approx, expected)
        )

    return check


def test_round_audit(assert_rows):
    expected = [
        (1, 1, 2, 0, 0, 0, 0, True),
        (1, 2, 1, 1, 0, 0, 1, False),
        (1, 3, 2, 0, 0, 0, 1, True),
        (1, 4, 0, 0, 2, 1, 0, False),
        (2, 1, 1, 0, 0, 0, 0, True),
    ]
    assert_rows(shard_reports.audit_training_rounds, expected)


def test_shard_divergence(assert_rows):
    distances = {(1, 1, 0): 1, (1, 1, 1): 1, (1, 3, 0): 2, (1, 3, 1): 2, (2, 1, 0): 0}
    expected = [
        row
        for key, d in distances.items()
        for row in [(*key, 1, 0, 0), (*key, 2, d, d)]
    ]
    assert_rows(shard_reports.shard_divergence, expected)


def test_weight_change_skips_incomplete_rounds(assert_rows):
    expected = [(1, 1, 0, None, None), (1, 3, 3, 1, 3), (2, 1, 2, None, None)]
    assert_rows(shard_reports.round_weight_change, expected)


def test_round_averages_predict_lowest_class_on_ties(assert_rows):
    loss = loss_on_tiny_pair
    expected = [
        (1, 1, 3, loss(0), 1 / 3, (loss(-1) + loss(1)) / 2, False),
        (1, 3, 3, loss(3), 1 / 3, (loss(1) + loss(5)) / 2, True),
        (2, 1, 3, loss(-2), 1 / 3, loss(-2), True),
    ]
    assert_rows(shard_reports.evaluate_round_averages, expected)


def test_confusion_matrix_includes_absent_classes(assert_rows):
    label_counts = {0: 1, 3: 2, 5: 2}
    expected = [
        (
            (
                label,
                prediction,
                label_counts[label] * (prediction == 3),
                float(prediction == 3),
            )
            if label in label_counts
            else (label, prediction, 0, None)
        )
        for label in range(10)
        for prediction in range(10)
    ]
    assert_rows(evaluation.confusion_matrix, expected)


def test_class_metrics(assert_rows):
    expected = [
        ("current", 0, 1, 0, 0, None, 0, MISS),
        ("current", 1, 0, 0, 0, None, None, None),
        ("current", 3, 2, 5, 2, 0.4, 1, HIT),
        ("tied", 0, 1, 5, 1, 0.2, 1, math.log(10)),
        ("tied", 1, 0, 0, 0, None, None, None),
        ("tied", 3, 2, 0, 0, None, 0, math.log(10)),
    ]
    assert_rows(evaluation.class_metrics, expected, "digit IN (0, 1, 3)")


def test_worst_predictions_break_ties_by_sample_id(assert_rows):
    expected = [(0, 1, 5, 3, MISS), (5, 1, 4, 3, MISS), (5, 2, 9, 3, MISS)]
    assert_rows(evaluation.worst_predictions, expected)


def test_shard_class_counts_exclude_invalid_labels_and_remainder(assert_rows):
    counts = {(shard_no, label): 0 for shard_no in range(2) for label in range(10)}
    counts |= {(0, 1): 2, (1, 1): 1, (1, 2): 1}
    expected = [(2, *key, n, n / 2) for key, n in counts.items()]
    assert_rows(partial(preparation.shard_class_counts, shard_counts=[2]), expected)


def test_pair_validation(assert_rows):
    expected = [
        ("/a", "test", "", "ok", 3, 0),
        ("/a", "train", "", "ok", 3, 2),
        ("/a", "train", "-4", "count_mismatch", None, None),
        ("/b", "test", "", "missing_labels", None, None),
        ("/b", "train", "", "bad_images", None, None),
    ]
    assert_rows(files.idx_validate_pairs, expected, "suffix IN ('', '-4')")


def test_enlarged_file_verification(assert_rows):
    expected = [
        ("/a", "-1", "ok", 0),
        ("/a", "-2", "different", 2),
        ("/a", "-3", "wrong_header", None),
        ("/a", "-4", "unsound", None),
        ("/b", "-2", "no_source", None),
    ]
    assert_rows(enlargement.verify_enlarged_files, expected)


def test_enlargement_requests(assert_rows):
    def hash_files(*contents):
        return [hashlib.sha256(content).hexdigest() for content in contents]

    rejections = enumerate(
        ["too_large", "negative_copies", "missing_argument", "bad_input"], 2
    )
    expected = [
        (
            0,
            "done",
            0,
            *hash_files(builders.make_image_file([], (2, 3)), make_label_file([])),
        ),
        (1, "done", 3, *hash_files(TINY_IMAGE_FILE, TINY_LABEL_FILE)),
        *[(*rejection, None, None, None) for rejection in rejections],
    ]
    assert_rows(enlargement.enlarge_requested_datasets, expected)
