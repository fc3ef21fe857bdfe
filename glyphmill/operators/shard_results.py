"""Validate the shard models reported by training tasks, handling retries, duplicates and truncation.

A shard's *result* in a round is the deduplicated rows of its latest attempt. It is valid
(``is_whole``) if it has exactly the parameters of its run's network, all finite. A round is
*complete* if it has exactly the shards that the run requested and every result is valid.

Every aggregation key includes a shard or a parameter, never just the run, so a long-lived run
does not cause partition skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.labels import N_CLASSES
from glyphmill.functions.network import DEFAULT_HIDDEN, count_parameters
from glyphmill.functions.pixels import DIGIT_PIXELS
from glyphmill.operators.sharding import DEFAULT_SHARDS
from glyphmill.sources.scratch import materialize

ROUND_KEY = ["run_id", "round_no"]
SHARD_KEY = [*ROUND_KEY, "shard_no"]
ATTEMPT_KEY = [*SHARD_KEY, "attempt"]
PARAMETER_KEY = ["layer", "i", "j"]

# Defaults for the options that a submitted run leaves null.
RUN_DEFAULTS = {
    "scale_factor": 1,
    "caching": 0,
    "nr_tasks": DEFAULT_SHARDS,
    "n_inputs": DIGIT_PIXELS,
    "n_hidden": DEFAULT_HIDDEN,
}

# Spark orders NaN above infinity, so this one comparison rules out both.
_IS_FINITE = "abs(weight) < double('inf')"
_IS_EXPECTED = "shard_no >= 0 AND shard_no < nr_tasks"


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill null run options with their defaults."""
    return runs.fillna(RUN_DEFAULTS)


def get_latest_attempts(reports: DataFrame) -> DataFrame:
    """Summarise each shard's latest attempt in one row, without shuffling the raw reports.

    Each row has the ``attempt``, its distinct parameter count, whether it contains duplicates
    (``has_repeats``), whether every row is valid for some network (``is_plausible``), and the
    minimum layer sizes that fit all its parameters.
    """
    # Count distinct parameters with a 64-bit bitmap per tile of 16 by 4 parameters,
    # which allows map-side partial aggregation.
    tile_key = F.expr("shiftright(i + 1L, 4)"), F.expr("shiftright(j, 2)")
    bit_mask = "shiftleft(1L, int((i + 1L) & 15) * 4 + (j & 3))"
    is_valid_index = (
        f"i >= -1 AND j >= 0 AND (layer = 1 OR layer = 2 AND j < {N_CLASSES})"
    )
    tile_stats = reports.groupBy(*ATTEMPT_KEY, "layer", *tile_key).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"bit_count(bit_or({bit_mask})) AS n_distinct"),
        F.expr(f"every({is_valid_index} AND {_IS_FINITE}) AS is_plausible"),
        F.expr("max(i) + 1L AS height"),
        F.expr("max(j) + 1L AS width"),
    )
    attempts = (
        tile_stats.repartition(*SHARD_KEY)
        .groupBy(ATTEMPT_KEY)
        .agg(
            F.expr("sum(n_distinct) AS n_parameters"),
            F.expr("any(n_rows > n_distinct) AS has_repeats"),
            F.expr("every(is_plausible) AS is_plausible"),
            F.expr("max(IF(layer = 1, height, 0)) AS least_inputs"),
            F.expr("max(IF(layer = 1, width, height)) AS least_hidden"),
        )
    )
    latest = F.max(F.struct(attempts.drop(*SHARD_KEY).columns))
    return (
        attempts.groupBy(SHARD_KEY)
        .agg(latest.alias("latest"))
        .select(*SHARD_KEY, "latest.*")
    )


def get_attempt_rows(
    reports: DataFrame, attempts: DataFrame, *columns: str
) -> DataFrame:
    """Return the deduplicated report rows of the given latest attempts, plus their ``columns``.

    Duplicates are rare, so only the attempts that contain them are shuffled for deduplication. The
    attempts are materialized first, which lets the planner broadcast them if they are small.
    """
    attempts = materialize(attempts.select(*ATTEMPT_KEY, "has_repeats", *columns))
    rows = reports.join(attempts, ATTEMPT_KEY)
    output_columns = [*SHARD_KEY, *columns, *PARAMETER_KEY, "weight"]
    deduplicated = rows.filter("has_repeats").select(output_columns).distinct()
    return rows.filter("NOT has_repeats").select(output_columns).union(deduplicated)


def average_results(results: DataFrame, *columns: str) -> DataFrame:
    """Count shards and average weights per round and parameter.

    The mean is null if any weight is not finite.
    """
    return results.groupBy(*ROUND_KEY, *columns, *PARAMETER_KEY).agg(
        F.expr("count(*) AS n_shards"),
        F.expr(f"IF(every({_IS_FINITE}), avg(weight), NULL) AS weight"),
    )


def check_results(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest ``attempt`` and its ``is_whole`` flag for each shard of a known run.

    Each row also includes the run's ``nr_tasks``, ``n_inputs`` and ``n_hidden``.
    """
    # The distinct parameters match the network exactly if all are in bounds and the counts agree.
    options = with_defaults(runs).select("run_id", "nr_tasks", "n_inputs", "n_hidden")
    fits_network = F.expr(
        "is_plausible AND least_inputs <= n_inputs AND least_hidden <= n_hidden"
    )
    expected_count = count_parameters(
        F.expr("bigint(n_inputs)"), F.expr("bigint(n_hidden)")
    )
    return (
        get_latest_attempts(reports)
        .join(options, "run_id")
        .withColumn(
            "is_whole", fits_network & (F.col("n_parameters") == expected_count)
        )
    )


def audit_rounds(results: DataFrame) -> DataFrame:
    """Count each round's valid, invalid, missing, unexpected and retried shards."""
    counts = results.groupBy(ROUND_KEY).agg(
        F.expr(f"count_if({_IS_EXPECTED} AND is_whole) AS n_whole"),
        F.expr(f"count_if({_IS_EXPECTED} AND NOT is_whole) AS n_broken"),
        F.expr(f"greatest(max(nr_tasks), 0) - count_if({_IS_EXPECTED}) AS n_missing"),
        F.expr(f"count_if(NOT ({_IS_EXPECTED})) AS n_unexpected"),
        F.expr("count_if(attempt > 0) AS n_retried"),
    )
    return counts.selectExpr("*", "n_broken + n_missing + n_unexpected = 0 AS complete")


def filter_complete_rounds(results: DataFrame) -> DataFrame:
    """Filter the output of :func:`check_results` to complete rounds."""
    window = f"OVER (PARTITION BY {', '.join(ROUND_KEY)})"
    is_complete = (
        f"count(*) {window} = nr_tasks AND every(is_whole AND {_IS_EXPECTED}) {window}"
    )
    return (
        results.withColumn("complete", F.expr(is_complete))
        .filter("complete")
        .drop("complete")
    )
