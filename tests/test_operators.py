"""Tests for column functions, row numbering, sharding and the exchange helpers."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from glyphmill.functions.labels import to_one_hot
from glyphmill.functions.pixels import normalize, to_matrix, to_record
from glyphmill.operators.exchange import tree_sum_vectors, replicate_rows
from glyphmill.operators.numbering import (
    renumber_records,
    number_rows,
    add_exclusive_prefix_sum,
)
from glyphmill.operators.packing import (
    add_feature_vectors,
    pack_pixels_lossless,
    unpack_pixels_lossless,
)
from glyphmill.operators.samples import deduplicate_within_batches
from glyphmill.operators.sampling import sample_per_group
from glyphmill.operators.sharding import cut_into_shards, repeat_records
from tests.builders import TINY_PIXELS


def make_records_df(spark, n_records):
    return spark.range(n_records).selectExpr(
        "id", "id AS record_no", f"{n_records}L AS n_records"
    )


def test_normalizes_and_reshapes_non_square_image(spark):
    image_df = spark.createDataFrame(
        [(TINY_PIXELS[0], 2, 3)], "pixels array<int>, n_rows int, n_cols int"
    )
    row = (
        image_df.withColumn("features", normalize())
        .withColumn("image", to_matrix("features"))
        .withColumn("flat", to_record())
        .first()
    )
    assert row.image == [[0.0, 0.2, 0.4], [0.6, 0.8, 1.0]]
    assert row.flat == row.features


@pytest.mark.parametrize("label", [None, -1, 10])
def test_one_hot_encoding_rejects_invalid_labels(spark, label):
    with pytest.raises(SparkRuntimeException, match="not a class label"):
        spark.range(1).select(F.lit(label).cast("int").alias("label")).select(
            to_one_hot()
        ).collect()


def test_pixel_packing_round_trip_is_lossless(spark):
    rows = list(enumerate([None, [], [0, 255], [None], [256], [-1, 3], [7]]))
    images_df = spark.createDataFrame(rows, "id int, pixels array<int>").coalesce(1)
    assert unpack_pixels_lossless(pack_pixels_lossless(images_df)).collect() == rows


def test_feature_vectors_are_exact_for_all_byte_values(spark):
    images_df = spark.createDataFrame(
        [(bytes(range(256)),), (b"\x01",)], "pixels binary"
    ).coalesce(1)
    assert add_feature_vectors(images_df).collect() == [
        (pixels, np.divide(list(pixels), 255).tobytes())
        for (pixels,) in images_df.collect()
    ]


def test_removes_duplicates_within_batch(spark):
    samples_df = spark.range(3000, numPartitions=1).selectExpr(
        "least(id, 2) AS sample_id"
    )
    assert deduplicate_within_batches(samples_df).collect() == [(0,), (1,), (2,)]


def test_sampling_returns_same_rows_when_initial_margin_is_too_small(spark):
    samples_df = spark.range(500).selectExpr("id AS sample_id", "id < 7 AS team")
    sampled_rows = sorted(sample_per_group(samples_df, "team", 20).collect())
    assert Counter(row[::2] for row in sampled_rows) == {(True, 7): 7, (False, 493): 20}
    assert (
        sorted(sample_per_group(samples_df, "team", 20, margin=0.4).collect())
        == sampled_rows
    )


def test_row_numbering_splits_skewed_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(3000).selectExpr(
        "IF(id < 2700, 0, id % 50) AS team", "xxhash64(id) AS key"
    )
    numbered = number_rows(skewed_df, ["team"], ["key"])

    group_sizes = Counter(row.team for row in skewed_df.collect())
    next_index = Counter()
    expected = []
    for group, key in sorted(skewed_df.collect()):
        expected.append((group, key, next_index[group], group_sizes[group]))
        next_index[group] += 1
    assert sorted(numbered.rows.collect()) == expected
    assert sorted(numbered.sizes.collect()) == sorted(group_sizes.items())
    partition_counts = numbered.rows.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1000


def test_prefix_sum_carries_across_range_partitions(spark, like_a_cluster):
    sizes_df = spark.range(200).selectExpr("id", "id % 7 AS size")
    prefix_sums = (
        add_exclusive_prefix_sum(sizes_df, [], ["id"], "size", "before")
        .orderBy("id")
        .collect()
    )
    assert [row.before for row in prefix_sums] == [
        0,
        *accumulate(k % 7 for k in range(199)),
    ]


@pytest.mark.parametrize(
    "n, remainder, sizes",
    [
        (10, "drop", [2, 2, 2, 2]),
        (10, "last", [2, 2, 2, 4]),
        (10, "spread", [2, 3, 2, 3]),
        (7, "spread", [1, 2, 2, 2]),
        (4, "drop", [1, 1, 1, 1]),
        (3, "drop", []),
        (3, "last", []),
    ],
)
def test_shards_are_contiguous(spark, n, remainder, sizes):
    shards_df = cut_into_shards(make_records_df(spark, n), 4, remainder).orderBy(
        "record_no"
    )
    assert shards_df.select("shard_no", "position", "shard_size").collect() == [
        (shard_no, position, size)
        for shard_no, size in enumerate(sizes)
        for position in range(size)
    ]


@pytest.mark.parametrize("arguments", [(0,), (-1,), (2.0,), (4, "round")])
def test_sharding_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        cut_into_shards(make_records_df(spark, 8), *arguments)


@pytest.mark.parametrize("copies", [0, 1, 3, 200])
def test_repeat_records_concatenates_full_copies(spark, copies):
    repeated_df = repeat_records(make_records_df(spark, 3), copies).select(
        "record_no", "copy_no", "id"
    )
    assert sorted(repeated_df.collect()) == [
        (k, k // 3, k % 3) for k in range(3 * copies)
    ]


def test_repeat_records_rejects_negative_copy_count(spark):
    with pytest.raises(ValueError, match="copies"):
        repeat_records(make_records_df(spark, 3), -1)


def test_multilevel_replication_emits_each_copy_once(spark):
    replicated_df = replicate_rows(spark.range(30), "copy_no", "id", most=29, width=3)
    assert sorted(replicated_df.collect()) == [
        (n, k) for n in range(30) for k in range(n)
    ]


def test_tree_aggregation_sums_each_vector_once(spark):
    rows = [
        (key, lane, np.array([lane, 1.0]).tobytes())
        for key in (1, 11)
        for lane in range(key)
    ]
    vectors_df = spark.createDataFrame(rows, "key int, lane int, vector binary")
    sums = tree_sum_vectors(
        vectors_df, ["key"], "vector", n_lanes=11, width=3
    ).collect()
    assert {key: np.frombuffer(total).tolist() for key, total in sums} == {
        1: [0, 1],
        11: [55, 11],
    }


def test_renumbering_removes_gaps_at_block_boundaries_and_across_missing_blocks(
    spark, like_a_cluster
):
    positions_by_file = {
        "holes": [1, 2, 4, 7, 16, 17, 18, 19, 22],
        "whole": range(5),
        "far": [2**32 - 2],
    }
    rows = [
        (file, position, position)
        for file, positions in positions_by_file.items()
        for position in positions
    ]
    records_df = spark.createDataFrame(
        rows, "file string, place long, record_no long"
    ).repartition(3)
    assert set(renumber_records(records_df, ["file"], block=4).collect()) == {
        (file, position, i, len(positions))
        for file, positions in positions_by_file.items()
        for i, position in enumerate(positions)
    }
    assert renumber_records(records_df.limit(0), ["file"]).count() == 0
