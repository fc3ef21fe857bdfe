"""Load the digit classifier's training data from a file store and report rejected inputs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.labels import is_valid_label
from glyphmill.functions.pixels import DIGIT_COLS, DIGIT_ROWS
from glyphmill.operators.fitting import Splits
from glyphmill.operators.numbering import add_exclusive_prefix_sum
from glyphmill.operators.pair_table import PairTable, read_cached_splits
from glyphmill.operators.samples import SPLITS
from glyphmill.operators.sharding import require_count
from glyphmill.sources.file_store import FileStore
from glyphmill.sources.idx_catalog import PAIR_KEY, describe_pairs, find_invalid_pairs
from glyphmill.sources.idx_reader import (
    BLOCK_RECORDS,
    read_labels,
    read_pairs,
    split_members,
    materialize_without_images,
)
from glyphmill.sources.scratch import materialize

_BLOCK_KEY = ["split", "folder", "block_no"]
_BLOCK_NO = f"record_no DIV {BLOCK_RECORDS} AS block_no"
_HAS_DIGIT_SHAPE = f"n_rows = {DIGIT_ROWS} AND n_cols = {DIGIT_COLS}"


class DigitFiles:
    """Valid 28x28 image/label pairs in all folders, with the training split at one scale factor."""

    def __init__(
        self, store: FileStore, scale: int = 1, splits: Sequence[str] = SPLITS
    ):
        require_count("scale", scale, 1)
        self.scale = scale
        self._store = store
        self._members = split_members(store, [scale]).filter(
            F.col("split").isin(*splits)
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Pair metadata, with otherwise valid pairs marked ``wrong_shape`` if not 28x28."""
        status = (
            f"IF(status = 'ok' AND NOT ({_HAS_DIGIT_SHAPE}), 'wrong_shape', status)"
        )
        return materialize(
            describe_pairs(self._catalogue).withColumn("status", F.expr(status))
        )

    def fill(self, cache: PairTable) -> DataFrame:
        """Add missing pairs to the feature cache and return each pair's key and ``from_cache``."""
        actions = cache.refresh(self._store, self.pairs, keep_others=True)
        return actions.selectExpr(*PAIR_KEY, "action = 'kept' AS from_cache")

    def splits(self, cache: PairTable | None = None) -> Splits:
        """Read records with valid labels from the files or a populated cache.

        Records are numbered by folder and position. The files are already ordered, so a record's
        number is the count of preceding valid labels. Computing it needs only the label files,
        which avoids sorting or materializing pixel data.
        """
        block_stats = (
            self._labels.selectExpr("*", _BLOCK_NO)
            .groupBy(_BLOCK_KEY)
            .agg(
                F.count_if(is_valid_label()).alias("n_valid"),
                F.collect_list(F.when(~is_valid_label(), F.col("record_no"))).alias(
                    "gaps"
                ),
            )
        )
        blocks = materialize(
            add_exclusive_prefix_sum(
                block_stats, ["split"], _BLOCK_KEY[1:], "n_valid", "before"
            )
        )
        sizes = dict.fromkeys(SPLITS, 0) | dict(
            blocks.groupBy("split").sum("n_valid").collect()
        )
        index_in_block = (
            f"record_no % {BLOCK_RECORDS} - size(filter(gaps, gap -> gap < record_no))"
        )

        def read_numbered_split(split: str) -> DataFrame:
            records = self._records(split, cache).selectExpr("*", _BLOCK_NO)
            return records.join(blocks, _BLOCK_KEY).selectExpr(
                "split",
                "pixels AS inputs",
                "label",
                f"before + {index_in_block} AS record_no",
                f"{sizes[split]}L AS n_records",
            )

        return Splits(
            read_numbered_split("train"),
            read_numbered_split("test"),
            sizes["train"],
            sizes["test"],
        )

    def refused_pairs(self) -> DataFrame:
        """Return the rejected pairs with their ``reason``."""
        return find_invalid_pairs(self.pairs)

    def refused_records(self) -> DataFrame:
        """Return the records of accepted pairs whose label is not a valid class."""
        return self._labels.filter(~is_valid_label())

    @cached_property
    def _catalogue(self) -> DataFrame:
        return materialize_without_images(self._members)

    @cached_property
    def _labels(self) -> DataFrame:
        files = self._catalogue.join(
            self.pairs.filter("status = 'ok'"), PAIR_KEY, "left_semi"
        )
        return read_labels(self._store, files, carry=PAIR_KEY).drop("file_path")

    def _records(self, split: str, cache: PairTable | None) -> DataFrame:
        in_split = F.col("split") == split
        if cache is not None:
            return read_cached_splits(cache, self.pairs.filter("status = 'ok'")).filter(
                in_split
            )
        eligible_files = self._members.filter(f"NOT holds_images OR {_HAS_DIGIT_SHAPE}")
        return read_pairs(self._store, eligible_files.filter(in_split)).filter(
            is_valid_label()
        )
