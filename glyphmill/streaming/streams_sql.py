"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from glyphmill.plans.shared_sql import (
    METRICS,
    PAIRS,
    SAMPLES,
    build_serving_cte,
    build_shard_results_ctes,
)

INGESTED_RECORDS = f"""
WITH {PAIRS}
SELECT folder, split, record_no, pixels, label, ready_at
FROM records WHERE suffix = '' AND label <= 9
"""

PAIRS_WITHIN_A_WEEK = f"""
WITH {SAMPLES}
SELECT sample_id, pixels, label, scanned_at, labelled_at
FROM unique_images JOIN unique_labels USING (sample_id)
WHERE abs(epoch_us(labelled_at) - epoch_us(scanned_at)) <= 604800000000
"""

ARRIVAL_PREDICTIONS = f"""
WITH {SAMPLES}, {build_serving_cte("usable_images")}
SELECT sample_id, dataset_id, scanned_at, prediction, confidence FROM scored
"""

DAILY_METRICS = f"""
WITH {SAMPLES}, {build_serving_cte("samples")}
SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_day, count(*) AS n_samples, {METRICS}
FROM scored
GROUP BY scan_day
"""

COMPLETE_ROUND_AVERAGES = f"""
WITH {build_shard_results_ctes()}
SELECT run_id, round_no, layer, i, j, avg(weight) AS weight FROM results_complete GROUP BY ALL
"""
