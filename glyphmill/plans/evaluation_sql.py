"""DuckDB reference queries for the jobs in :mod:`glyphmill.plans.evaluation`."""

from glyphmill.plans.shared_sql import (
    FILES,
    LOSS,
    METRICS,
    SAMPLES,
    build_scored_cte,
    build_serving_cte,
)

_TEST_SAMPLES = "(FROM samples WHERE split = 'test')"

PREDICTIONS = f"""
WITH {SAMPLES}, {build_serving_cte("usable_images")}
SELECT sample_id, probability, prediction FROM scored
"""

FILE_PREDICTIONS = f"""
WITH {FILES}, {build_serving_cte("(FROM image_records WHERE n_rows = 28 AND n_cols = 28)")}
SELECT file_path, record_no, prediction, confidence FROM scored
"""

MODEL_METRICS = f"""
WITH {SAMPLES}, {build_scored_cte(_TEST_SAMPLES, "model_weights")}
SELECT model_name, coalesce(n_samples, 0) AS n_samples, loss, accuracy
FROM networks
LEFT JOIN (SELECT model_name, count(*) AS n_samples, {METRICS} FROM scored GROUP BY model_name)
USING (model_name)
"""

COLLECTION_METRICS = f"""
WITH {SAMPLES}, {build_serving_cte("(FROM samples WHERE split IN ('train', 'test'))")}
SELECT dataset_id, split, dataset_name, count(*) AS n_samples, {METRICS}
FROM scored LEFT JOIN datasets USING (dataset_id)
GROUP BY dataset_id, split, dataset_name
"""

CONFUSION_MATRIX = f"""
WITH {SAMPLES}, {build_serving_cte(_TEST_SAMPLES)},
cells AS (SELECT (range // 10)::INT AS label, (range % 10)::INT AS prediction FROM range(100)),
counts AS (
    SELECT label, prediction, count(sample_id) AS n_samples
    FROM cells LEFT JOIN scored USING (label, prediction) GROUP BY ALL
)
SELECT *, n_samples / nullif(sum(n_samples) OVER (PARTITION BY label), 0) AS share_of_label
FROM counts
"""

DIGIT_METRICS = f"""
WITH {SAMPLES}, {build_scored_cte(_TEST_SAMPLES, "model_weights")}
SELECT model_name, digit,
       count(*) FILTER (label = digit) AS n_labelled,
       count(*) FILTER (prediction = digit) AS n_predicted,
       count(*) FILTER (label = digit AND prediction = digit) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS class_precision,
       n_correct / nullif(n_labelled, 0) AS class_recall,
       avg({LOSS}) FILTER (label = digit) AS loss
FROM (SELECT model_name, unnest(range(10))::INT AS digit FROM networks)
LEFT JOIN scored USING (model_name)
GROUP BY model_name, digit
"""

TOP_MISCLASSIFICATIONS = f"""
WITH {SAMPLES}, {build_serving_cte(_TEST_SAMPLES)}
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(loss, 6) DESC, sample_id)::INT
           AS rank_no,
       sample_id, prediction, loss
FROM (SELECT *, {LOSS} AS loss FROM scored WHERE prediction != label)
QUALIFY rank_no <= 20
"""
