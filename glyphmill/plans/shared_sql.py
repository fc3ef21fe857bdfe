"""CTEs and SQL expressions shared by the ``*_sql`` modules.

Those modules define each job's expected output in DuckDB SQL, over views named after the input
tables. The queries favour readability over scalability and serve as the reference in tests.
"""

CUTOFF = "TIMESTAMPTZ '2025-03-16 00:00:00+00'"

PIXELS_IN_RANGE = (
    "len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = len(pixels)"
)
FEATURES = "list_transform(pixels, lambda p: p::DOUBLE / 255)"
TARGET = "list_transform(range(10), lambda c: (c = label)::INT::DOUBLE)"
LOSS = "-ln(greatest(probability[label + 1], 1e-7))"
METRICS = f"avg({LOSS}) AS loss, avg((prediction = label)::INT) AS accuracy"

SAMPLES = f"""
unique_images AS (SELECT DISTINCT ON (sample_id) * FROM images),
unique_labels AS (SELECT DISTINCT * FROM image_labels),
usable_images AS (SELECT * FROM unique_images WHERE len(pixels) = 784 AND {PIXELS_IN_RANGE}),
samples AS (
    SELECT * FROM usable_images JOIN unique_labels USING (sample_id) WHERE label BETWEEN 0 AND 9
)"""

FILES = """
fields AS (
    SELECT *, length(hex(file_bytes)) // 2 AS n_bytes,
           list_transform(range(least(n_bytes // 4, 4)),
                          lambda k: ('0x' || substr(hex(file_bytes[1:16]), 8 * k + 1, 8))::BIGINT)
           AS field
    FROM idx_files
),
files AS (
    SELECT file_path, modified_at, file_bytes, n_bytes, field[1] AS magic, field[2] AS n_records,
           field[3] AS n_rows, field[4] AS n_cols,
           CASE WHEN n_bytes < 8 OR (magic = 2051 AND n_bytes < 16) THEN 'short_header'
                WHEN magic NOT IN (2049, 2051) THEN 'bad_magic'
                WHEN magic = 2051 AND (n_rows = 0 OR n_cols = 0) THEN 'bad_shape'
                WHEN magic = 2051 AND n_bytes < 16 + n_records::HUGEINT * n_rows * n_cols
                     THEN 'short_payload'
                WHEN magic = 2049 AND n_bytes < 8 + n_records THEN 'short_payload'
                ELSE 'ok' END AS status
    FROM fields
),
image_bytes AS (
    SELECT file_path, record_no, n_rows, n_cols, 16 + record_no * n_rows * n_cols AS skipped,
           hex(file_bytes[skipped + 1:skipped + n_rows * n_cols]) AS digits
    FROM (SELECT *, unnest(range(n_records)) AS record_no
          FROM files WHERE status = 'ok' AND magic = 2051)
),
image_records AS (
    SELECT file_path, record_no, n_rows::INT AS n_rows, n_cols::INT AS n_cols,
           list_transform(regexp_extract_all(digits, '..'), lambda d: ('0x' || d)::INT) AS pixels
    FROM image_bytes
),
label_records AS (
    SELECT file_path, record_no,
           ('0x' || hex(file_bytes[record_no + 9:record_no + 9]))::INT AS label
    FROM (SELECT *, unnest(range(n_records)) AS record_no
          FROM files WHERE status = 'ok' AND magic = 2049)
)"""

PAIRS = f"""{FILES},
members AS (
    SELECT * EXCLUDE (name, file_bytes), name.folder, name.kind, name.suffix,
           IF(name.stem = 'train', 'train', 'test') AS split
    FROM (SELECT *, regexp_extract(
              file_path, '(?s)^(.*)/(train|t10k)-(images-idx3|labels-idx1)-ubyte(-[0-9]+|)$',
              ['folder', 'stem', 'kind', 'suffix']) AS name FROM files)
    WHERE name.stem != ''
),
pairs AS (
    SELECT folder, split, suffix, i.file_path AS images_path, l.file_path AS labels_path,
           i.n_records, i.n_rows, i.n_cols, greatest(i.modified_at, l.modified_at) AS ready_at,
           CASE WHEN i.file_path IS NULL THEN 'missing_images'
                WHEN l.file_path IS NULL THEN 'missing_labels'
                WHEN i.status != 'ok' OR i.magic != 2051 THEN 'bad_images'
                WHEN l.status != 'ok' OR l.magic != 2049 THEN 'bad_labels'
                WHEN i.n_records != l.n_records THEN 'count_mismatch'
                ELSE 'ok' END AS status
    FROM (FROM members WHERE kind = 'images-idx3') i
    FULL JOIN (FROM members WHERE kind = 'labels-idx1') l USING (folder, split, suffix)
),
records AS (
    SELECT folder, split, suffix, ready_at, i.record_no, i.pixels, l.label
    FROM pairs
    JOIN image_records i ON i.file_path = images_path
    JOIN label_records l ON l.file_path = labels_path AND l.record_no = i.record_no
    WHERE status = 'ok'
)"""


def build_shard_results_ctes(
    name: str = "results", source: str = "shard_weights"
) -> str:
    """Build the CTEs ``<name>``, ``<name>_checked``, ``<name>_audit`` and ``<name>_complete``."""
    return f"""
{name} AS (
    SELECT DISTINCT run_id, round_no, shard_no, attempt, layer, i, j, weight::DOUBLE AS weight
    FROM {source}
    QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, round_no, shard_no)
),
{name}_checked AS (
    SELECT run_id, round_no, shard_no, attempt, folder, tasks, inputs,
           shard_no BETWEEN 0 AND tasks - 1 AS expected,
           count(*) = (inputs + 1) * hidden + (hidden + 1) * 10
           AND bool_and(isfinite(weight) AND (
               (layer = 1 AND i BETWEEN -1 AND inputs - 1 AND j BETWEEN 0 AND hidden - 1)
               OR (layer = 2 AND i BETWEEN -1 AND hidden - 1 AND j BETWEEN 0 AND 9))) AS whole
    FROM {name}
    JOIN (SELECT run_id, folder, coalesce(nr_tasks, 4)::BIGINT AS tasks,
                 coalesce(n_inputs, 784)::BIGINT AS inputs, coalesce(n_hidden, 50)::BIGINT AS hidden
          FROM train_runs) USING (run_id)
    GROUP BY run_id, round_no, shard_no, attempt, folder, tasks, inputs, hidden
),
{name}_audit AS (
    SELECT run_id, round_no,
           count(*) FILTER (expected AND whole) AS n_whole,
           count(*) FILTER (expected AND NOT whole) AS n_broken,
           greatest(tasks, 0) - count(*) FILTER (expected) AS n_missing,
           count(*) FILTER (NOT expected) AS n_unexpected,
           count(*) FILTER (attempt > 0) AS n_retried,
           n_broken = 0 AND n_missing = 0 AND n_unexpected = 0 AS complete
    FROM {name}_checked
    GROUP BY run_id, round_no, tasks
),
{name}_complete AS (
    FROM {name} SEMI JOIN (FROM {name}_audit WHERE complete) USING (run_id, round_no)
)"""


def build_scored_cte(
    images: str, weights: str, model_key: str = "model_name", on: str = "true"
) -> str:
    """Build the ``scored`` CTE, with a prediction for each image and model joined by ``on``."""
    return f"""
units AS (
    SELECT {model_key}, layer, j, list(weight::DOUBLE ORDER BY i) AS unit
    FROM {weights} GROUP BY ALL
),
networks AS (
    SELECT {model_key}, list(unit ORDER BY j) FILTER (layer = 2) AS output_units
    FROM units GROUP BY ALL
),
inputs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS image_no, list_prepend(1::DOUBLE, {FEATURES}) AS x
    FROM {images}
),
activations AS (
    SELECT {model_key}, image_no,
           list_prepend(1::DOUBLE, list(
               1 / (1 + exp(least(-list_dot_product(x, unit), 700))) ORDER BY j)) AS h
    FROM inputs JOIN (FROM units WHERE layer = 1) hidden_units ON {on}
    GROUP BY {model_key}, image_no
),
outputs AS (
    SELECT {model_key}, image_no,
           list_transform(output_units, lambda unit: list_dot_product(h, unit)) AS logits
    FROM activations JOIN networks USING ({model_key})
),
odds AS (SELECT *, list_transform(logits, lambda z: exp(z - list_max(logits))) AS e FROM outputs),
scored AS (
    SELECT {model_key}, inputs.* EXCLUDE (pixels, x),
           list_transform(e, lambda v: v / list_sum(e)) AS probability,
           (list_position(e, list_max(e)) - 1)::INT AS prediction,
           list_max(e) / list_sum(e) AS confidence
    FROM odds JOIN inputs USING (image_no)
)"""


def build_serving_cte(images: str) -> str:
    """Build the ``scored`` CTE for the serving model."""
    return build_scored_cte(images, "(FROM model_weights WHERE model_name = 'current')")
