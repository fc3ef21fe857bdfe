"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from glyphmill import cli
from glyphmill.sources import file_store
from tests import builders


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_enlarge_then_train_on_folder(tmp_path, capsys):
    files = builders.make_pair(
        "/train", builders.cycle_labels(10)
    ) | builders.make_pair("/t10k", [1, 2, 3])
    data = builders.write_tree(tmp_path, files)
    assert (
        cli.main(["enlarge_dataset", data, "--copies", "7", "--files-root", data]) == 0
    )
    options = ["--scale", "7", "--tasks", "3", "--rounds", "1"]
    assert cli.main(["train_digit_classifier", data, *options]) == 0
    assert "|1|69|3|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "arguments", [["nowhere"], [".", "--tasks", "0"], [".", "--rounds", "1"]]
)
def test_failed_run_returns_nonzero_exit_code(tmp_path, monkeypatch, capsys, arguments):
    monkeypatch.chdir(tmp_path)
    assert cli.main(["train_digit_classifier", *arguments]) == 1
    assert "train_digit_classifier failed" in capsys.readouterr().err


def test_save_writes_all_rows(spark, handmade, tmp_path):
    assert (
        cli.main(
            ["idx_describe", handmade, "--show", "1", "--save", f"{tmp_path}/result"]
        )
        == 0
    )
    n_files = len(builders.handmade_tables()["idx_files"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == n_files


def test_rejects_non_integer_copy_count():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["enlarge_dataset", "data", "--copies", "many"])


def test_enlarge_named_files_skips_directory_listing(tmp_path, monkeypatch):
    monkeypatch.delattr(file_store, "list_tree")
    files = {"/scans": builders.TINY_IMAGE_FILE, "/digits": builders.TINY_LABEL_FILE}
    command = [
        "enlarge_named_files",
        builders.write_tree(tmp_path, files),
        "--images",
        "scans",
    ]
    assert cli.main([*command, "--labels", "digits", "--copies", "0"]) == 0
    assert cli.main([*command, "--labels", "digits", "--copies", "-1"]) == 1
    assert cli.main([*command, "--labels", "absent", "--copies", "2"]) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main(command)


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    options = parse(
        ["sweep_training_options", "data", "--learning-rates", "0.1", "1e-3"]
    )
    assert (options.learning_rates, options.hidden_sizes) == (
        [0.1, 0.001],
        (25, 50, 100),
    )
    cutoff = parse(["upsert_late_labels", "data", "--cutoff", "2025-03-02"]).cutoff
    assert cutoff == datetime(2025, 3, 2, tzinfo=UTC)
    assert parse(["train_digit_classifier", "data", "--caching"]).caching is True
