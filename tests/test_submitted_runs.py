"""Tests for processing the queue of submitted training runs."""

import pytest

from glyphmill.plans import submitted_runs
from glyphmill.plans.submitted_runs import RunResults, train_submitted_runs
from tests import builders, serial


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("runs"))


@pytest.fixture(scope="module")
def outcomes(spark, handmade, output):
    return sorted(
        train_submitted_runs(spark, handmade, runs_per_wave=3, output=output).collect()
    )


def test_each_run_is_trained_or_rejected_with_first_validation_error(outcomes):
    null_counts = None, None
    assert [row[:4] for row in outcomes] == [
        (1, "trained", 70, 9999),
        (2, "trained", 70, 9999),
        (3, "trained", 70, 9999),
        (4, "bad_input", *null_counts),
        (5, "bad_arguments", *null_counts),
        (6, "bad_input", *null_counts),
        (7, "trained", 140, 25),
        (8, "trained", 282, 25),
        (9, "trained", 142, 25),
        (10, "too_few", *null_counts),
        (11, "bad_input", *null_counts),
        (12, "bad_arguments", *null_counts),
        (13, "bad_arguments", *null_counts),
        (14, "bad_arguments", *null_counts),
        (15, "bad_input", *null_counts),
        (16, "too_few", *null_counts),
    ]
    assert all((row.loss is None) == (row.status != "trained") for row in outcomes)


def test_standard_network_runs_reach_high_accuracy(outcomes):
    assert outcomes[6].accuracy > 0.9 and outcomes[7].accuracy > 0.9


@pytest.mark.parametrize(
    "run_id, folder, shape", [(2, "/small", (4, 5)), (8, "/a", (28, 28))]
)
def test_stored_weights_reproduce_reported_metrics(
    spark, handmade, output, outcomes, run_id, folder, shape
):
    results = RunResults(spark, output)
    stored = serial.parameters_from_rows(
        results.weights().filter(f"run_id = {run_id}").collect()
    )
    held_out = serial.file_records(handmade, f"{folder}/t10k-images-idx3-ubyte", shape)
    expected = pytest.approx(serial.metrics(stored, held_out))
    assert outcomes[run_id - 1][4:] == expected

    history = sorted(results.history().filter(f"run_id = {run_id}").collect())
    assert [row.round_no for row in history] == list(range(1, 11))
    assert history[-1][2:] == expected


def test_restart_skips_completed_runs(spark, handmade, output, outcomes, monkeypatch):
    monkeypatch.delattr(submitted_runs, "fit_fleet")
    assert (
        sorted(train_submitted_runs(spark, handmade, output=output).collect())
        == outcomes
    )


def test_short_runs_are_saved_before_long_run_fails(spark, tmp_path, monkeypatch):
    files = builders.make_pair(
        "/a/train", builders.cycle_labels(8)
    ) | builders.make_pair("/a/t10k", [1])
    runs = [
        (size, "/a", None, None, None, None, size, builders.march_timestamp(1))
        for size in (5, 100_000)
    ]
    tables = {"idx_files": builders.file_rows(files), "train_runs": runs}
    input_dir = builders.write_tables(tmp_path / "data", tables)
    hidden_sizes_per_call = []
    original_fit_fleet = submitted_runs.fit_fleet

    def fail_on_long_run(plans, *args):
        hidden_sizes_per_call.append([plan.n_hidden for plan in plans.collect()])
        if 100_000 in hidden_sizes_per_call[-1]:
            raise OSError("the cluster went away")
        return original_fit_fleet(plans, *args)

    monkeypatch.setattr(submitted_runs, "fit_fleet", fail_on_long_run)
    for _ in range(2):
        with pytest.raises(OSError, match="went away"):
            train_submitted_runs(spark, input_dir, output=f"{tmp_path}/out")
    assert hidden_sizes_per_call == [[5], [100_000], [100_000]]
