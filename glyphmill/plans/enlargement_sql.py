"""DuckDB SQL equivalents of the results of the jobs in :mod:`glyphmill.plans.enlargement`."""

from glyphmill.plans.shared_sql import FILES, PAIRS

_ENLARGED = """
enlarged AS (
    SELECT file_path, copies, n_records * copies AS n_written,
           unhex(printf('%08x%08x', magic, n_written) || CASE magic
               WHEN 2049 THEN repeat(hex(file_bytes[9:8 + n_records]), copies)
               ELSE hex(file_bytes[9:16])
                    || repeat(hex(file_bytes[17:16 + n_records * n_rows * n_cols]), copies)
           END) AS bytes
    FROM wanted JOIN files USING (file_path)
)"""

TRIPLED_FILES = f"""
WITH {PAIRS},
wanted AS (
    SELECT unnest([images_path, labels_path]) AS file_path, 3 AS copies
    FROM pairs WHERE status = 'ok' AND split = 'train' AND suffix = ''
),
{_ENLARGED}
SELECT file_path || '-3' AS output_path, n_written AS n_records, octet_length(bytes) AS n_bytes,
       sha256(bytes) AS sha256
FROM enlarged
"""

REQUEST_OUTCOMES = f"""
WITH {FILES},
checked AS (
    SELECT r.*,
           CASE WHEN nr_copies IS NULL OR images_path IS NULL OR labels_path IS NULL
                     THEN 'missing_argument'
                WHEN nr_copies < 0 THEN 'negative_copies'
                WHEN i.n_records IS NULL OR i.n_records IS DISTINCT FROM l.n_records
                     THEN 'bad_input'
                WHEN i.n_records * nr_copies > 4294967295 THEN 'too_large'
                ELSE 'done' END AS status
    FROM enlarge_requests r
    LEFT JOIN (FROM files WHERE status = 'ok' AND magic = 2051) i ON i.file_path = images_path
    LEFT JOIN (FROM files WHERE status = 'ok' AND magic = 2049) l ON l.file_path = labels_path
),
wanted AS (
    SELECT DISTINCT unnest([images_path, labels_path]) AS file_path, nr_copies AS copies
    FROM checked WHERE status = 'done'
),
{_ENLARGED},
done AS (
    SELECT request_id, i.n_written AS n_records, sha256(i.bytes) AS images_sha256,
           sha256(l.bytes) AS labels_sha256
    FROM checked
    JOIN enlarged i ON i.file_path = images_path AND i.copies = nr_copies
    JOIN enlarged l ON l.file_path = labels_path AND l.copies = nr_copies
    WHERE status = 'done'
)
SELECT request_id, status, n_records, images_sha256, labels_sha256
FROM checked LEFT JOIN done USING (request_id)
"""

DOUBLED_PAIRS = f"""
WITH {PAIRS},
wanted AS (
    SELECT unnest([images_path, labels_path]) AS file_path, 2 AS copies
    FROM pairs WHERE status = 'ok'
),
{_ENLARGED},
named AS (SELECT *, folder || IF(split = 'train', '/train', '/t10k') AS stem FROM pairs)
SELECT stem || '-images-idx3-ubyte' || suffix AS images_path,
       stem || '-labels-idx1-ubyte' || suffix AS labels_path,
       IF(status = 'ok', 'done', 'bad_input') AS status,
       i.n_written // 2 AS n_source, i.n_written AS n_records,
       sha256(i.bytes) AS images_sha256, sha256(l.bytes) AS labels_sha256
FROM named
LEFT JOIN enlarged i ON i.file_path = named.images_path
LEFT JOIN enlarged l ON l.file_path = named.labels_path
"""

COPY_CHECKS = f"""
WITH {PAIRS},
checked AS (
    SELECT e.folder, e.split, e.suffix, s.n_records AS n_source,
           CASE WHEN e.status != 'ok' THEN 'unsound'
                WHEN s.folder IS NULL THEN 'no_source'
                WHEN e.n_rows != s.n_rows OR e.n_cols != s.n_cols
                     OR e.n_records != e.suffix[2:]::DOUBLE * s.n_records THEN 'wrong_header'
           END AS fault
    FROM pairs e
    LEFT JOIN (FROM pairs WHERE suffix = '' AND status = 'ok') s
    ON s.folder = e.folder AND s.split = e.split
    WHERE e.split = 'train' AND e.suffix != ''
),
differences AS (
    SELECT c.folder, c.suffix, count(*) AS n
    FROM (FROM checked WHERE fault IS NULL) c
    JOIN records e USING (folder, split, suffix)
    JOIN (FROM records WHERE split = 'train' AND suffix = '') s
    ON s.folder = c.folder AND s.record_no = e.record_no % nullif(n_source, 0)
    WHERE e.pixels != s.pixels OR e.label != s.label
    GROUP BY ALL
)
SELECT folder, suffix, coalesce(fault, IF(n IS NULL, 'ok', 'different')) AS status,
       IF(fault IS NULL, coalesce(n, 0), NULL) AS n_different
FROM checked LEFT JOIN differences USING (folder, suffix)
"""
