"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from glyphmill.functions.network import Network
from glyphmill.operators import training
from glyphmill.operators.digit_files import DigitFiles
from glyphmill.operators.fitting import ModelSpec, Splits, fit
from glyphmill.operators.pair_table import feature_cache
from glyphmill.plans import enlargement, evaluation, files, preparation, shard_reports
from glyphmill.sources import idx_writer
from glyphmill.sources.file_store import open_store
from glyphmill.streaming.label_lookup import LabelLookup
from tests import builders


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle exchange in a formatted plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.confusion_matrix,
        evaluation.evaluate_by_dataset,
        evaluation.worst_predictions,
    ],
)
def test_single_model_scoring_does_not_shuffle_pixels(spark, handmade, plan_of, job):
    plan = plan_of(job(spark, handmade))
    assert get_shuffled_columns(plan) and not any(
        "pixels" in columns for columns in get_shuffled_columns(plan)
    )
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(split", plan)
    assert "scanned_at" not in plan and "labelled_at" not in plan


def test_worst_predictions_applies_limit_before_shuffle(spark, handmade, plan_of):
    plan = plan_of(evaluation.worst_predictions(spark, handmade), "simple")
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_deduplication_and_join_share_shuffles(spark, handmade, plan_of):
    plan = plan_of(preparation.attach_labels(spark, handmade))
    assert len(get_shuffled_columns(plan)) == 2
    assert "partial_first(pixels" in plan


def test_loading_file_pairs_uses_one_scan_and_one_shuffle(spark, handmade, plan_of):
    plan = plan_of(files.load_split(spark, handmade), "simple")
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_folder_store_reads_file_contents_after_shuffle(spark, tmp_path, plan_of):
    data_dir = builders.write_tree(tmp_path, builders.make_pair("/train", [1]))
    plan = plan_of(files.load_split(spark, data_dir), "simple")
    assert plan.rindex("ArrowEvalPython") < plan.index("Exchange")


def test_enlarge_filters_sources_before_shuffling_them_once(
    spark, handmade, plan_of, monkeypatch
):
    plans = []
    original_checkpoint = idx_writer.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(idx_writer, "checkpoint", capture_plan_and_checkpoint)
    enlargement.enlarge_dataset(spark, handmade)
    (plan,) = plans
    assert (
        len(
            re.findall(
                r"\b(records|content|file_bytes)#", str(get_shuffled_columns(plan))
            )
        )
        == 1
    )
    assert re.search(r" Exchange.*\n(.*(Project|Filter).*\n)*.*BroadcastHashJoin", plan)


def test_training_from_files_does_not_sort_or_copy_pixels(
    spark, handmade, plan_of, tmp_path
):
    digit_files = DigitFiles(open_store(spark, handmade))
    cache = feature_cache(spark, str(tmp_path))
    plan = plan_of(digit_files.splits().train)
    assert "rangepartitioning" not in plan and "idx_files.parquet" in plan

    digit_files.fill(cache)
    plan = plan_of(digit_files.splits(cache).train)
    assert f"{tmp_path}/rows" in plan
    assert not re.search("rangepartitioning|features#|idx_files", plan)


def test_label_lookup_prunes_to_batch_keys_with_pushdown_and_semi_join(spark, plan_of):
    lookup = LabelLookup(
        spark.range(1000).selectExpr("id AS sample_id", "int(id % 12) AS label")
    )
    labelled_df = lookup.attach(spark.range(500, 504).toDF("sample_id"))
    plan = plan_of(labelled_df, "simple")
    assert "GreaterThanOrEqual(sample_id,500), LessThanOrEqual(sample_id,503)" in plan
    assert re.search(r"BroadcastHashJoin .*LeftSemi.*\n.*Filter.*\n.*FileScan", plan)
    assert sorted(labelled_df.collect()) == [(500, 8), (501, 9)]


def test_audit_does_not_shuffle_weights(spark, handmade, plan_of):
    shuffles = get_shuffled_columns(
        plan_of(shard_reports.audit_training_rounds(spark, handmade))
    )
    assert shuffles and not any("weight" in columns for columns in shuffles)


def test_distributed_training_round_does_not_reshuffle_cached_records(
    spark, configure, plan_of, monkeypatch
):
    plans = []
    original_checkpoint = training.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(plan_of(df, "simple"))
        return original_checkpoint(df)

    samples_df = spark.range(99).selectExpr(
        "id", "'train' AS split", "X'00FF' AS pixels", "1 AS label"
    )
    splits = Splits.of(samples_df, ["id"])
    configure("spark.sql.shuffle.partitions", 200)
    monkeypatch.setattr(training, "checkpoint", capture_plan_and_checkpoint)
    options = training.TrainingOptions(broadcast_bytes=0)
    fit(splits, [ModelSpec("model", Network.random(2, 2))], 2, options)
    assert len(plans) == 2
    for plan in plans:
        assert re.search(r"FlatMapCoGroupsInArrow .*\n\W*InMemoryTableScan", plan)
