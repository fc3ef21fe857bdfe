"""DuckDB reference queries for the jobs in :mod:`glyphmill.plans.shard_reports`."""

from glyphmill.plans.shared_sql import (
    CUTOFF,
    METRICS,
    PAIRS,
    build_scored_cte,
    build_shard_results_ctes,
)

_AVERAGES = """
averages AS (
    SELECT run_id, round_no, layer, i, j, avg(weight) AS weight FROM results_complete GROUP BY ALL
)"""

# Scores the test split of each run's folder with the weights in the ``models`` CTE.
_SCORED_IN_FOLDER = build_scored_cte(
    "(FROM records WHERE split = 'test' AND suffix = '' AND record_no < 10000 AND label <= 9)",
    """(SELECT models.*, folder AS run_folder, coalesce(n_inputs, 784) AS run_inputs
        FROM models JOIN train_runs USING (run_id))""",
    "run_id, round_no, shard_no, run_folder, run_inputs",
    "run_folder = folder AND run_inputs = len(pixels)",
)
_TESTED = f"""{_SCORED_IN_FOLDER},
tested AS (
    SELECT run_id, round_no, shard_no, count(*) AS n_test, {METRICS}
    FROM scored GROUP BY run_id, round_no, shard_no
)"""

AVERAGED_WEIGHTS = f"""
WITH {build_shard_results_ctes()}
SELECT run_id, round_no, layer, i, j, count(*) AS n_shards,
       IF(bool_and(isfinite(weight)), avg(weight) FILTER (isfinite(weight)), NULL) AS weight
FROM results
GROUP BY run_id, round_no, layer, i, j
"""

ROUND_AUDIT = f"WITH {build_shard_results_ctes()} FROM results_audit"

SHARD_METRICS = f"""
WITH {PAIRS}, {build_shard_results_ctes()},
models AS (
    FROM results SEMI JOIN (FROM results_checked WHERE whole) USING (run_id, round_no, shard_no)
),
{_TESTED}
FROM tested
"""

LEARNING_CURVES = f"""
WITH {PAIRS}, {build_shard_results_ctes()}, {_AVERAGES},
models AS (FROM results_complete UNION ALL BY NAME SELECT *, -1 AS shard_no FROM averages),
{_TESTED}
SELECT run_id, round_no, n_test, loss, accuracy, mean_shard_loss,
       round_no = max(round_no) OVER (PARTITION BY run_id) AS is_summary
FROM (FROM tested WHERE shard_no = -1)
JOIN (SELECT run_id, round_no, avg(loss) AS mean_shard_loss
      FROM tested WHERE shard_no >= 0 GROUP BY ALL) USING (run_id, round_no)
"""

SHARD_DISTANCES = f"""
WITH {build_shard_results_ctes()}, {_AVERAGES}
SELECT run_id, round_no, shard_no, layer, sqrt(sum((r.weight - a.weight) ** 2)) AS distance,
       max(abs(r.weight - a.weight)) AS max_difference
FROM results_complete r JOIN averages a USING (run_id, round_no, layer, i, j)
GROUP BY ALL
"""

WEIGHT_CHANGES = f"""
WITH {build_shard_results_ctes()}, {_AVERAGES},
sequence AS (
    SELECT run_id, round_no,
           lag(round_no) OVER (PARTITION BY run_id ORDER BY round_no) AS previous_round
    FROM results_audit WHERE complete
)
SELECT run_id, round_no, sqrt(sum(weight ** 2)) AS weight_norm, previous_round,
       sqrt(sum((weight - previous_weight) ** 2)) AS change_norm
FROM averages
JOIN sequence USING (run_id, round_no)
LEFT JOIN (SELECT run_id, round_no AS previous_round, layer, i, j, weight AS previous_weight
           FROM averages) USING (run_id, previous_round, layer, i, j)
GROUP BY run_id, round_no, previous_round
"""

_EARLY_RESULTS = build_shard_results_ctes(
    "early", f"(FROM shard_weights WHERE finished_at < {CUTOFF})"
)

LATEST_MODELS = f"""
WITH {build_shard_results_ctes()}, {_AVERAGES}, {_EARLY_RESULTS}
SELECT run_id, layer, i, j, round_no, weight, earlier_round
FROM averages
LEFT JOIN (SELECT run_id, max(round_no) AS earlier_round
           FROM early_audit WHERE complete GROUP BY run_id) USING (run_id)
QUALIFY round_no = max(round_no) OVER (PARTITION BY run_id)
"""
