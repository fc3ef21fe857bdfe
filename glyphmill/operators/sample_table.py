"""A persistent sample table that handles images and labels arriving in any order."""

from pyspark.sql import DataFrame, SparkSession

from glyphmill.operators.packing import pack_pixels_lossless, unpack_pixels_lossless
from glyphmill.operators.samples import deduplicate_samples
from glyphmill.sources.versioned import VersionedTable

_SCHEMA = (
    "sample_id bigint, dataset_id bigint, split string, pixels array<int>, scanned_at timestamp,"
    " label int, labelled_at timestamp, part string"
)


class SampleTable:
    """A merge-on-read table with one row per image, joined to its label on ``sample_id``.

    Each load appends only new images and labels, as a single version. A late-arriving label never
    causes pixels to be rewritten, and an early label becomes visible once its image arrives.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = VersionedTable(spark, path, _SCHEMA, partition_by="part")

    def merge(self, images: DataFrame, labels: DataFrame) -> int:
        """Insert new images and labels, skipping existing ones, and return the load's version."""
        stored = self._log.read()

        def get_new_rows(incoming: DataFrame, part: str) -> DataFrame:
            existing_ids = stored.filter(f"part = '{part}'").select("sample_id")
            return deduplicate_samples(incoming).join(
                existing_ids, "sample_id", "left_anti"
            )

        # Deduplication sorts the rows, so pack the pixels first to use a quarter of the memory.
        new_images = unpack_pixels_lossless(
            get_new_rows(pack_pixels_lossless(images), "image")
        )
        return self._log.write_parts(
            {"image": new_images, "label": get_new_rows(labels, "label")}
        )

    def read(self) -> DataFrame:
        """Read the samples, with their load versions in ``image_load`` and ``label_load``."""
        stored = self._log.read()
        images = stored.filter("part = 'image'").selectExpr(
            "sample_id",
            "dataset_id",
            "split",
            "pixels",
            "scanned_at",
            "version AS image_load",
        )
        labels = stored.filter("part = 'label'").selectExpr(
            "sample_id", "label", "labelled_at", "version AS label_load"
        )
        return images.join(labels, "sample_id", "left")
