"""Tests for jobs that train from IDX files."""

from itertools import count

import pytest

from glyphmill.operators import pair_table
from glyphmill.operators.digit_files import DigitFiles
from glyphmill.operators.training import ShardTrainer
from glyphmill.plans import file_training, shard_reports
from glyphmill.sources.file_store import open_store
from tests import builders, serial
from tests.comparing import assert_same_rows

TRAIN_FILES = ".*/train-images-idx3-ubyte"
TEST_FILES = ".*/t10k-images-idx3-ubyte"


@pytest.fixture(scope="module")
def held_out(handmade):
    return serial.file_records(handmade, TEST_FILES)


@pytest.fixture(scope="module")
def models(handmade):
    shards = serial.split_into_shards(serial.file_records(handmade, TRAIN_FILES), 4)
    return serial.train(serial.load_parameters(handmade, "initial"), shards, 10)


@pytest.fixture
def decodings(monkeypatch):
    """Record the ``read_pairs`` calls a cache makes to decode source files."""
    calls, read_pairs = [], pair_table.read_pairs

    def read_pairs_spy(*args):
        calls.append(args)
        return read_pairs(*args)

    monkeypatch.setattr(pair_table, "read_pairs", read_pairs_spy)
    return calls


def test_classifier_learns_and_reports_final_round(spark, data_dir, tmp_path):
    rows = file_training.train_digit_classifier(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    train, held_out = (
        serial.file_records(data_dir, regex) for regex in (TRAIN_FILES, TEST_FILES)
    )
    assert [row[:3] for row in rows] == [
        (k, len(train) // 4 * 4, len(held_out)) for k in range(1, 11)
    ]
    assert rows[-1].loss < rows[0].loss and rows[-1].accuracy > 0.75

    saved_model = serial.load_parameters(tmp_path, "trained")
    assert rows[-1][3:] == pytest.approx(serial.metrics(saved_model, held_out))
    summary = spark.read.parquet(str(tmp_path / "summary"))
    assert summary.select(list(rows[-1].asDict())).collect() == rows[-1:]


def test_scale_selects_enlarged_files_and_rejections_are_reported(spark, tmp_path):
    files = {
        **builders.make_pair("/a/train", [1, 2, 3]),
        **builders.make_pair("/a/train", [1, 2, 3, 77], copies=2),
        **builders.make_pair("/a/t10k", [1]),
        **builders.make_pair("/b/t10k", [1], (14, 56)),
        "/b/train-images-idx3-ubyte-2": builders.make_image_file([]),
    }
    data = builders.write_tree(tmp_path / "data", files)
    output = str(tmp_path / "out")
    history = file_training.train_digit_classifier(
        spark, data, 2, True, 5, rounds=1, output=output
    )
    assert [row[:3] for row in history.collect()] == [(1, 5, 1)]
    assert sorted(spark.read.parquet(f"{output}/refused_pairs").collect()) == [
        ("/b", "test", "", "wrong_shape"),
        ("/b", "train", "-2", "missing_labels"),
    ]
    rejected = spark.read.parquet(f"{output}/refused_records")
    assert sorted(rejected.collect()) == [("/a", "train", "-2", k, 77) for k in (3, 7)]


def test_training_on_enlarged_files_ignores_stale_stored_copies(
    spark, handmade, held_out, tmp_path
):
    rows = file_training.train_on_enlarged_dataset(
        spark, handmade, output=str(tmp_path)
    ).collect()
    n_train = len(serial.file_records(handmade, TRAIN_FILES, copies=3)) // 4 * 4
    assert sorted(row[:3] for row in rows) == [
        (k, n_train, len(held_out)) for k in range(1, 11)
    ]
    assert max(rows).accuracy == 1
    assert (
        tmp_path / "files" / "mail room" / "süd" / "train-labels-idx1-ubyte-3"
    ).exists()


def test_records_are_numbered_across_blocks_folders_and_invalid_labels(spark, tmp_path):
    labels = {
        "/b": [99, 1, 2],
        "/a": [10 if k % 1365 == 0 else k % 10 for k in range(4200)],
    }
    for folder, folder_labels in labels.items():
        builders.write_tree(
            tmp_path, builders.make_pair(f"{folder}/train", folder_labels)
        )
    train = DigitFiles(open_store(spark, str(tmp_path))).splits().train
    expected = enumerate(label for label in labels["/a"] + labels["/b"] if label < 10)
    assert sorted(train.select("record_no", "label").collect()) == list(expected)


def test_second_cached_run_skips_decoding(spark, handmade, models, held_out, decodings):
    rows = file_training.train_with_feature_cache(spark, handmade, rounds=2).collect()
    assert len(decodings) == 1
    assert {(row.run_no, row.from_cache) for row in rows} == {(1, False), (2, True)}
    for run_no in 1, 2:
        serial.assert_history(
            [row for row in rows if row.run_no == run_no], models[:2], held_out
        )


def test_cache_entries_are_preserved_across_launches_at_different_scales(
    spark, handmade, models, held_out, decodings
):
    rows = sorted(
        file_training.reuse_cache_across_launches(spark, handmade, rounds=1).collect()
    )
    assert [row[:5] for row in rows] == [
        (1, 1, 0, 8, 184),
        (2, 2, 3, 3, 300),
        (3, 1, 8, 0, 184),
    ]
    assert len(decodings) == 2
    assert (
        rows[0][5:] == pytest.approx(serial.metrics(models[0], held_out)) == rows[2][5:]
    )


def test_scaled_job_resumes_and_reuses_cache(spark, handmade, tmp_path, decodings):
    options = {"scale": 2, "caching": True, "rounds": 3}
    expected = file_training.train_digit_classifier(
        spark, handmade, output=f"{tmp_path}/a", **options
    )
    resumed = file_training.train_resumably(
        spark, handmade, output=f"{tmp_path}/b", **options
    )
    assert [row.launch_no for row in resumed.collect()] == [1, 2, 2]
    assert_same_rows(resumed.drop("launch_no").toArrow(), expected.toArrow())
    assert len(decodings) == 1
    statuses = spark.read.parquet(f"{tmp_path}/b/launches").select(
        "launch_no", "status"
    )
    assert sorted(statuses.collect()) == [(1, "stopped"), (2, "finished")]
    with pytest.raises(ValueError, match="other inputs"):
        file_training.train_resumably(spark, handmade, rounds=3, output=f"{tmp_path}/b")


def test_shard_models_are_saved_and_evaluated_per_round(
    spark, handmade, models, held_out, tmp_path
):
    result = file_training.validate_shards_each_round(
        spark, handmade, 4, 2, str(tmp_path)
    )
    shards = serial.split_into_shards(serial.file_records(handmade, TRAIN_FILES), 4)
    expected = [
        (round_no, shard_no, len(shard), len(held_out))
        + serial.metrics(serial.train_epoch(initial, shard), held_out)
        + serial.metrics(models[round_no - 1], held_out)
        for round_no, initial in [
            (1, serial.load_parameters(handmade, "initial")),
            (2, models[0]),
        ]
        for shard_no, shard in enumerate(shards)
    ]
    assert sorted(result.collect()) == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]
    audit = shard_reports.audit_training_rounds(spark, str(tmp_path))
    assert sorted(audit.select("round_no", "complete").collect()) == [
        (1, True),
        (2, True),
    ]


def test_resumed_job_matches_uninterrupted_job(spark, handmade, models, held_out):
    rows = sorted(file_training.train_resume_after_stop(spark, handmade).collect())
    assert [row.launch_no for row in rows] == [1] * 4 + [2] * 6
    serial.assert_history(rows, models, held_out)


def test_resume_skips_checkpointed_rounds_and_ignores_partial_write(
    spark, handmade, delivered, models, held_out, tmp_path, monkeypatch
):
    output = str(tmp_path)
    launch = file_training.train_from_initial_model
    assert launch(spark, handmade, output, rounds=2, time_limit=0).count() == 1
    # Simulate a partial write: a data file without a commit marker.
    builders.write_tree(
        tmp_path, {"/rounds/version=2/write_id=torn/part-0.parquet": b"PAR1"}
    )

    rows = sorted(launch(spark, handmade, output, rounds=2).collect())
    assert [row.launch_no for row in rows] == [1, 2]
    serial.assert_history(rows, models[:2], held_out)
    saved_model = serial.parameters_from_rows(
        file_training.newest_weights(spark, output).collect()
    )
    assert serial.flatten(saved_model) == pytest.approx(
        serial.flatten(models[1]), abs=1e-7
    )

    monkeypatch.delattr(ShardTrainer, "train_rounds")
    relaunched = launch(spark, handmade, output, rounds=2)
    assert sorted(relaunched.collect()) == rows
    with pytest.raises(ValueError, match="another number of tasks"):
        launch(spark, handmade, output, tasks=5)
    with pytest.raises(ValueError, match="other inputs"):
        launch(spark, delivered, output, models_dir=handmade)
