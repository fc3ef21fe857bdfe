"""The arithmetic inside tasks."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from glyphmill.functions.batches import (
    as_binary,
    as_labels,
    as_matrix,
    as_ragged,
    consecutive_groups,
    restore_nulls,
)
from glyphmill.functions.network import Adam, Network, count_parameters, parameter_keys
from tests import serial

RNG = np.random.default_rng(1)
PIXELS = RNG.integers(0, 256, (300, 784), dtype=np.uint8)
LABELS = RNG.integers(0, 10, 300)


def test_the_standard_network_has_39760_parameters_in_sorted_order():
    keys = [tuple(key) for key in parameter_keys(784, 50).T]
    assert len(set(keys)) == count_parameters(784, 50) == 39_760
    assert keys == sorted(keys)


def test_random_networks_are_repeatable_and_have_zero_biases():
    network = Network.random(seed=3)
    assert np.array_equal(network.weights, Network.random(seed=3).weights)
    assert not np.array_equal(network.weights, Network.random(seed=4).weights)
    assert np.array_equal(network.weights == 0, parameter_keys(784, 50)[1] == -1)


def test_gradient_matches_finite_differences():
    network = Network(
        6, 3, np.random.default_rng(2).normal(size=count_parameters(6, 3))
    )
    pixels, labels = PIXELS[:5, :6], LABELS[:5]

    def loss(nudge):
        return Network(6, 3, network.weights + nudge).score(pixels, labels)[1].mean()

    slopes = [
        (loss(nudge) - loss(-nudge)) / 2e-6
        for nudge in 1e-6 * np.eye(network.weights.size)
    ]
    np.testing.assert_allclose(network.gradient(pixels, labels), slopes, atol=1e-8)


def test_adam_matches_the_textbook_form_and_can_be_handed_over():
    start = Network.random()
    adam = Adam(start, 0.001)
    for first in range(0, 300, 32):
        successor = Adam(start, 0.001)
        successor.restore(adam.state.tobytes(), adam.n_steps)
        adam = successor
        adam.step(
            adam.network.gradient(
                PIXELS[first : first + 32], LABELS[first : first + 32]
            )
        )
    expected = serial.train_epoch(
        serial.unflatten(start), serial.Records(PIXELS / 255, LABELS)
    )
    np.testing.assert_allclose(
        adam.network.weights, serial.flatten(expected), atol=1e-11
    )


def test_a_blank_network_predicts_class_zero_with_loss_ln_ten():
    predictions, losses = Network(784, 50, np.zeros(39_760)).score(PIXELS, LABELS)
    assert not predictions.any()
    np.testing.assert_allclose(losses, np.log(10))


@pytest.mark.filterwarnings("error")
def test_huge_logits_give_finite_results():
    network = Network(784, 50, Network.random().weights * 1e5)
    np.testing.assert_allclose(network.probabilities(PIXELS).sum(axis=1), 1)
    assert network.score(PIXELS, LABELS)[1].max() == pytest.approx(16.118096)


def test_an_image_gets_the_same_bits_in_any_batch():
    network = Network.random()
    alone = [network.probabilities(PIXELS[k : k + 1])[0] for k in range(len(PIXELS))]
    assert np.array_equal(network.probabilities(PIXELS), alone)


def test_real_valued_inputs_are_not_scaled():
    network = Network.random()
    np.testing.assert_allclose(
        network.probabilities(PIXELS / 255), network.probabilities(PIXELS)
    )


@given(
    st.lists(st.none() | st.lists(st.integers(0, 255), max_size=5)), st.integers(0, 3)
)
def test_packing_keeps_every_row_of_a_sliced_column(rows, skipped):
    column = pa.array(rows, pa.list_(pa.int32()))[skipped:]
    offsets, values = as_ragged(column.drop_null())
    packed = restore_nulls(as_binary(offsets, values.astype(np.uint8)), column)
    assert packed.to_pylist() == [
        None if row is None else bytes(row) for row in rows[skipped:]
    ]


@pytest.mark.parametrize("rows", [[b"abc", b"d"], [b"ab", None]])
def test_inputs_of_the_wrong_width_are_refused(rows):
    with pytest.raises(ValueError, match="2 values"):
        as_matrix(pa.array(rows), 2)


@pytest.mark.parametrize("label", [None, -1, 10])
def test_labels_that_name_no_class_are_refused(label):
    with pytest.raises(ValueError, match="labels"):
        as_labels(pa.array([1, label]))


def test_groups_continue_across_batches():
    batches = [pa.record_batch({"key": list(keys)}) for keys in ("aab", "b", "bc")]
    sizes = [(key, len(rows)) for key, rows in consecutive_groups(iter(batches), "key")]
    assert sizes == [("a", 2), ("b", 3), ("c", 1)]
