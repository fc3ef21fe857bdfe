"""DuckDB reference queries for the jobs in :mod:`glyphmill.plans.preparation`."""

from glyphmill.plans.shared_sql import (
    CUTOFF,
    FEATURES,
    PIXELS_IN_RANGE,
    SAMPLES,
    TARGET,
)

_RANKED = f"""{SAMPLES},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY sample_id) - 1 AS place, count(*) OVER () AS n
    FROM samples WHERE split = 'train'
)"""

NORMALIZED_IMAGES = f"""
WITH {SAMPLES}
SELECT sample_id, {FEATURES} AS features FROM unique_images WHERE len(pixels) > 0 AND {PIXELS_IN_RANGE}
"""

IMAGE_MATRICES = f"""
WITH {SAMPLES}
SELECT sample_id,
       list_transform(range(n_rows), lambda r: pixels[r * n_cols + 1:(r + 1) * n_cols]) AS image
FROM unique_images JOIN datasets USING (dataset_id)
WHERE len(pixels) = n_rows::BIGINT * n_cols
"""

ONE_HOT_TARGETS = f"""
WITH {SAMPLES}
SELECT sample_id, label, {TARGET} AS target FROM unique_labels WHERE label BETWEEN 0 AND 9
"""

LABELLED_IMAGES = f"""
WITH {SAMPLES}
SELECT sample_id, dataset_id, split, pixels, label
FROM unique_images JOIN unique_labels USING (sample_id)
"""

INVALID_SAMPLES = f"""
WITH {SAMPLES}
SELECT sample_id, dataset_id,
       CASE WHEN scanned_at IS NULL THEN 'no_image'
            WHEN n_rows IS NULL THEN 'unknown_dataset'
            WHEN pixels IS NULL THEN 'no_pixels'
            WHEN len(pixels) != n_rows::BIGINT * n_cols THEN 'wrong_length'
            WHEN NOT ({PIXELS_IN_RANGE}) THEN 'bad_pixel'
            WHEN labelled_at IS NULL THEN 'no_label'
            WHEN label IS NULL OR label NOT BETWEEN 0 AND 9 THEN 'bad_label'
            WHEN split IS NULL OR split NOT IN ('train', 'test') THEN 'bad_split'
       END AS reason
FROM unique_images LEFT JOIN datasets USING (dataset_id) FULL JOIN unique_labels USING (sample_id)
WHERE reason IS NOT NULL
"""

MERGED_SAMPLES = f"""
WITH {SAMPLES}
SELECT sample_id, dataset_id, label,
       CASE WHEN scanned_at >= {CUTOFF} THEN 'inserted'
            WHEN labelled_at >= {CUTOFF} THEN 'updated'
            ELSE 'unchanged' END AS change
FROM unique_images LEFT JOIN unique_labels USING (sample_id)
"""

PREPARED_SAMPLES = f"""
WITH {SAMPLES}
SELECT sample_id, split, {FEATURES} AS features, label, {TARGET} AS target FROM samples
"""

EQUAL_SHARDS = f"""
WITH {_RANKED}
SELECT sample_id, place AS record_no, (place // (n // 4))::INT AS shard_no
FROM ranked WHERE place < n // 4 * 4
"""

SHARDS_PER_COLLECTION = f"""
WITH {SAMPLES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY sample_id) - 1 AS record_no,
           count(*) OVER (PARTITION BY dataset_id) AS n
    FROM samples WHERE split = 'train'
)
SELECT sample_id, dataset_id, record_no, least(record_no // (n // 4), 3)::INT AS shard_no
FROM ranked WHERE n >= 4
"""

CLASSES_PER_SHARD = f"""
WITH {_RANKED},
shards AS (
    SELECT n_shards, n // n_shards AS size, (place // (n // n_shards))::INT AS shard_no,
           label AS actual, unnest(range(10))::INT AS digit
    FROM (SELECT place, n, label, unnest([4, 16, 64]) AS n_shards FROM ranked)
    WHERE place < n // n_shards * n_shards
)
SELECT n_shards, shard_no, digit AS label, count(*) FILTER (actual = digit) AS n_samples,
       n_samples / size AS share
FROM shards
GROUP BY n_shards, shard_no, digit, size
"""

TRIPLED_SAMPLES = f"""
WITH {_RANKED}
SELECT copy_no * n + place AS record_no, copy_no, sample_id, pixels, label
FROM (SELECT *, unnest([0, 1, 2]) AS copy_no FROM ranked)
"""
