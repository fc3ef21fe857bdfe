"""DuckDB reference queries for the jobs in :mod:`glyphmill.plans.files`."""

from glyphmill.plans.shared_sql import CUTOFF, FILES, PAIRS

FILE_CATALOGUE = f"""
WITH {FILES}
SELECT file_path, n_bytes, magic,
       IF(status IN ('short_header', 'bad_magic'), NULL, n_records) AS n_records,
       IF(status != 'short_header' AND magic = 2051, n_rows, NULL) AS n_rows,
       IF(status != 'short_header' AND magic = 2051, n_cols, NULL) AS n_cols,
       status
FROM files
"""

PAIR_CHECKS = f"""
WITH {PAIRS}
SELECT folder, split, suffix, status,
       IF(status = 'ok', n_records, NULL) AS n_records,
       IF(status = 'ok', coalesce(n, 0), NULL) AS n_invalid_labels
FROM pairs
LEFT JOIN (SELECT file_path, count(*) AS n FROM label_records WHERE label > 9 GROUP BY ALL)
ON file_path = labels_path
"""

IMAGE_RECORDS = f"WITH {FILES} FROM image_records"

LABEL_RECORDS = f"WITH {FILES} FROM label_records"

SHARD_RANGES = f"""
WITH {PAIRS},
ranges AS (
    SELECT folder, split, suffix, n_rows, n_cols, shard_no::INT AS shard_no,
           shard_no * (n_records // 4) AS start_record,
           (shard_no + 1) * (n_records // 4) AS end_record
    FROM (SELECT *, unnest(range(4)) AS shard_no FROM pairs WHERE split = 'train' AND suffix = '')
)
SELECT folder, shard_no, start_record, end_record,
       16 + n_rows * n_cols * start_record AS image_offset, 8 + start_record AS label_offset,
       sum(list_sum(pixels))::BIGINT AS pixel_sum, sum(label)::BIGINT AS label_sum
FROM ranges JOIN records USING (folder, split, suffix)
WHERE record_no >= start_record AND record_no < end_record
GROUP BY ALL
"""

SPLITS_BY_SCALE = f"""
WITH {PAIRS}
SELECT scale_factor, folder, split, record_no, pixels, label
FROM records
JOIN (VALUES (1, 'train', ''), (2, 'train', '-2'), (1, 'test', ''), (2, 'test', ''))
     AS wanted(scale_factor, split, suffix) USING (split, suffix)
WHERE split = 'train' OR record_no < 10000
"""

LOAD_REPORT = f"""
WITH {PAIRS}
SELECT folder, split, status = 'ok' AS accepted,
       count(*) FILTER (label <= 9) AS n_loaded,
       count(*) FILTER (label > 9) AS n_quarantined,
       coalesce(sum(list_sum(pixels)) FILTER (label <= 9), 0)::BIGINT AS pixel_sum,
       coalesce(sum(label * list_sum(pixels)) FILTER (label <= 9), 0)::BIGINT AS pairing_sum
FROM pairs LEFT JOIN records USING (folder, split, suffix)
WHERE suffix = ''
GROUP BY ALL
"""

CACHE_REFRESH = f"""
WITH {PAIRS}
SELECT folder, split, IF(pairs.ready_at < {CUTOFF}, 'kept', 'prepared') AS action,
       count(*) FILTER (label <= 9) AS n_records,
       coalesce(sum(list_sum(pixels)) FILTER (label <= 9), 0)::DOUBLE / 255 AS feature_sum
FROM pairs LEFT JOIN records USING (folder, split, suffix)
WHERE suffix = '' AND status = 'ok'
GROUP BY ALL
"""
