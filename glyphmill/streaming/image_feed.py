"""Streaming image jobs: label joins, scoring, monitoring and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.labels import cross_entropy
from glyphmill.functions.network import Network
from glyphmill.functions.pixels import is_digit_image
from glyphmill.operators.fitting import (
    ModelSpec,
    Splits,
    fetch_models,
    open_trainer,
    build_initial_models,
)
from glyphmill.operators.metrics import loss_and_accuracy
from glyphmill.operators.models import (
    INITIAL_MODEL,
    SERVING_MODEL,
    TRAINED_MODEL,
    load_stored_network,
)
from glyphmill.operators.packing import (
    pack_pixels_lossless,
    pack_pixels,
    unpack_pixels_lossless,
)
from glyphmill.operators.samples import deduplicate_samples, deduplicate_within_batches
from glyphmill.operators.scoring import classify, classify_or_reject, score_images
from glyphmill.operators.sharding import DEFAULT_SHARDS, require_count
from glyphmill.operators.training import MODEL_SCHEMA, shuffled
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import read_table
from glyphmill.sources.versioned import KeyedTable, VersionedTable
from glyphmill.streaming.feeds import Feed
from glyphmill.streaming.label_lookup import LabelLookup

DAILY_SCHEMA = "scan_day date, n_samples bigint, loss double, accuracy double"

SECONDS_PER_DAY = 86_400


def stream_attach_labels(
    spark: SparkSession,
    data_dir: str,
    max_gap_days: int = 7,
    max_delay: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Join images to labels at most ``max_gap_days`` apart and append them to ``samples``.

    By default, join state is kept indefinitely, so no match is lost regardless of arrival order.
    If the source bounds lateness, pass that bound as ``max_delay``, such as '5 days', to set a
    watermark and let Spark evict state that can no longer match.
    """

    def deduplicate(df: DataFrame, event_time_col: str) -> DataFrame:
        if max_delay is None:
            return deduplicate_samples(df)
        watermarked_df = deduplicate_within_batches(df).withWatermark(
            event_time_col, max_delay
        )
        return watermarked_df.dropDuplicatesWithinWatermark(["sample_id"])

    feed = Feed(
        spark, output_folder(spark, output, "stream-labels"), files_per_batch, interval
    )
    images_df = feed.read_table(data_dir, "images")
    images_df = deduplicate(
        pack_pixels_lossless(images_df.select("sample_id", "pixels", "scanned_at")),
        "scanned_at",
    )
    labels_df = deduplicate(feed.read_table(data_dir, "image_labels"), "labelled_at")
    # Spark needs an interval condition to bound join state, but day intervals follow the session
    # time zone's DST changes. Pad the interval by a day and apply the exact limit in microseconds.
    padded_interval = f"INTERVAL {max_gap_days + 1} DAYS"
    is_within_gap = F.expr(
        f"""labelled_at >= scanned_at - {padded_interval} AND labelled_at <= scanned_at + {padded_interval}
            AND abs(unix_micros(labelled_at) - unix_micros(scanned_at))
                <= {max_gap_days * SECONDS_PER_DAY * 10**6}"""
    )
    joined_df = images_df.join(
        labels_df, (images_df["sample_id"] == labels_df["sample_id"]) & is_within_gap
    )
    output_df = feed.append_to_table(joined_df.drop(labels_df["sample_id"]), "samples")
    return unpack_pixels_lossless(output_df).select(
        "sample_id", "pixels", "label", "scanned_at", "labelled_at"
    )


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVING_MODEL,
    files_per_batch: int | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Classify incoming images and append each exactly once to the ``predictions`` table.

    Images that cannot be scored go to the quarantine partition with their pixels. Deduplication
    runs after scoring, so the pixels of valid images are neither shuffled nor kept in state.
    """
    feed = Feed(
        spark, output_folder(spark, output, "stream-predict"), files_per_batch, interval
    )
    images_df = feed.read_table(data_dir, "images").drop("split")
    images_df = images_df.withColumn(
        "rejected_pixels", F.when(~is_digit_image(), F.col("pixels"))
    )
    classified_df = classify_or_reject(
        images_df, load_stored_network(spark, data_dir, model)
    )
    predictions_df = deduplicate_samples(classified_df.drop("probability"))
    output_df = feed.append_to_table(predictions_df, "predictions", "outcome")
    return output_df.filter("outcome = 'scored'").select(
        "sample_id", "dataset_id", "scanned_at", "prediction", "confidence"
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVING_MODEL,
    files_per_batch: int | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain a model's loss and accuracy per UTC scan day in the ``metrics`` table."""
    feed = Feed(
        spark, output_folder(spark, output, "stream-metrics"), files_per_batch, interval
    )
    label_lookup = LabelLookup(read_table(spark, data_dir, "image_labels"))
    metrics_table = KeyedTable(
        spark, f"{feed.output}/metrics", DAILY_SCHEMA, ["scan_day"]
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        scores_df = label_lookup.attach(materialize(batch_df)).withColumn(
            "loss", cross_entropy()
        )
        batch_metrics_df = materialize(loss_and_accuracy(scores_df, ["scan_day"]))
        existing_df = metrics_table.read().join(
            batch_metrics_df, "scan_day", "left_semi"
        )
        merged_df = (
            batch_metrics_df.unionByName(existing_df)
            .groupBy("scan_day")
            .agg(
                F.expr("sum(n_samples) AS n_samples"),
                F.expr("sum(n_samples * loss) / sum(n_samples) AS loss"),
                F.expr("sum(round(n_samples * accuracy)) / sum(n_samples) AS accuracy"),
            )
        )
        metrics_table.replace(merged_df, version=batch_id)

    utc_day = F.expr(f"int(floor(unix_seconds(scanned_at) / {SECONDS_PER_DAY}))")
    images_df = feed.read_table(data_dir, "images").filter(is_digit_image())
    dated_df = images_df.select(
        "sample_id", F.date_from_unix_date(utc_day).alias("scan_day"), "pixels"
    )
    classified_df = classify(dated_df, load_stored_network(spark, data_dir, model))
    feed.process_batches(deduplicate_samples(classified_df), upsert_metrics)
    return metrics_table.read()


def stream_train_rounds(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = DEFAULT_SHARDS,
    files_per_batch: int | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train one round per batch of new samples and return the latest model's test metrics.

    Each batch's averaged weights are written to the ``models`` table with the batch ID as the
    version, so a batch replayed after a restart is not trained on twice.
    """
    require_count("n_shards", n_shards, 1)
    feed = Feed(
        spark, output_folder(spark, output, "stream-train"), files_per_batch, interval
    )
    labels_df = read_table(spark, data_dir, "image_labels")
    label_lookup = LabelLookup(labels_df)
    initial_network = load_stored_network(spark, data_dir, INITIAL_MODEL)
    models_table = VersionedTable(spark, f"{feed.output}/models", MODEL_SCHEMA)

    def load_latest_network() -> Network:
        return next(
            (model.network for model in fetch_models(models_table.latest())),
            initial_network,
        )

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        samples_df = label_lookup.attach(materialize(batch_df))
        versions = models_table.versions()
        if batch_id in versions or samples_df.isEmpty():
            return
        splits = Splits.of(samples_df, ["sample_id"])
        specs = [
            ModelSpec(
                TRAINED_MODEL,
                load_latest_network(),
                min(n_shards, splits.n_train),
                "spread",
            )
        ]
        with open_trainer(splits, specs, shuffled()) as trainer:
            trained_df = trainer.train_rounds(
                build_initial_models(splits, specs, len(versions))
            )
        models_table.write(trained_df, batch_id)

    train_df = feed.read_table(data_dir, "images").filter("split = 'train'")
    valid_df = train_df.filter(is_digit_image()).select("sample_id", "split", "pixels")
    feed.process_batches(deduplicate_samples(pack_pixels(valid_df)), train_batch)

    (n_train,) = models_table.read().selectExpr("nvl(sum(n_train), 0)").first()
    test_df = read_table(spark, data_dir, "images").filter("split = 'test'")
    return loss_and_accuracy(
        score_images(test_df, labels_df, load_latest_network()), []
    ).selectExpr(f"{n_train}L AS n_train", "n_samples AS n_test", "loss", "accuracy")
