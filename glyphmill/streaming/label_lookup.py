"""Static label lookup reused across micro-batches, with a cost that scales with batch size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.labels import is_valid_label
from glyphmill.operators.samples import deduplicate_samples
from glyphmill.sources.scratch import materialize

# Broadcast a batch's sample IDs only if it has at most this many rows.
MAX_BROADCAST_IDS = 2_000_000


class LabelLookup:
    """Valid, deduplicated labels, sorted by sample ID and materialized once."""

    def __init__(self, labels: DataFrame):
        valid_df = deduplicate_samples(
            labels.filter(is_valid_label()).select("sample_id", "label")
        )
        self._labels = materialize(valid_df.orderBy("sample_id"))

    def attach(self, batch_df: DataFrame) -> DataFrame:
        """Join ``label`` onto a materialized batch, dropping rows without a valid label.

        Only labels within the batch's ID range are read. If the IDs are few enough to broadcast,
        a semi join also filters out the unmatched labels in that range during the scan.
        """
        min_id, max_id, n_rows = batch_df.selectExpr(
            "min(sample_id)", "max(sample_id)", "count(*)"
        ).first()
        labels_df = self._labels.filter(
            F.col("sample_id").between(F.lit(min_id), F.lit(max_id))
        )
        if n_rows <= MAX_BROADCAST_IDS:
            labels_df = labels_df.join(
                F.broadcast(batch_df.select("sample_id")), "sample_id", "left_semi"
            )
        return batch_df.join(labels_df, "sample_id")
