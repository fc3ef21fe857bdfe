"""DuckDB reference queries for the jobs in :mod:`glyphmill.plans.export`."""

from glyphmill.plans.shared_sql import PIXELS_IN_RANGE, SAMPLES

EXPORTED_FILES = f"""
WITH {SAMPLES},
pairs AS (
    SELECT dataset_id, IF(split = 'train', 'train', 't10k') AS stem, count(*) AS n_records,
           printf('%08x%08x%08x%08x', 2051, count(*), n_rows, n_cols) || string_agg(
               array_to_string(list_transform(pixels, lambda p: printf('%02x', p)), ''), ''
               ORDER BY sample_id) AS image_digits,
           printf('%08x%08x', 2049, count(*))
               || string_agg(printf('%02x', label), '' ORDER BY sample_id) AS label_digits
    FROM unique_images JOIN unique_labels USING (sample_id) JOIN datasets USING (dataset_id)
    WHERE split IN ('train', 'test') AND label BETWEEN 0 AND 9
          AND len(pixels) = n_rows::BIGINT * n_cols AND {PIXELS_IN_RANGE}
    GROUP BY dataset_id, split, n_rows, n_cols
),
files AS (
    SELECT *, stem || '-images-idx3-ubyte' AS file_name, unhex(image_digits) AS bytes FROM pairs
    UNION ALL
    SELECT *, stem || '-labels-idx1-ubyte', unhex(label_digits) FROM pairs
)
SELECT dataset_id, file_name, n_records, octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM files
"""

RECORDS_ACROSS_PARTS = f"""
WITH {SAMPLES}
SELECT split, row_number() OVER (PARTITION BY split ORDER BY sample_id) - 1 AS record_no,
       pixels, label
FROM samples
WHERE split IN ('train', 'test')
"""
