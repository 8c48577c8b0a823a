"""DuckDB reference SQL used to verify the image queries in tests."""

UPLOADS = "(SELECT DISTINCT ON (upload_id) * FROM image_uploads)"

VALIDATE_UPLOADS = f"""
SELECT upload_id, coalesce(octet_length(content), 0) AS size_bytes,
    CASE WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'image/png'
         WHEN hex(content) LIKE 'FFD8FF%' THEN 'image/jpeg' END AS detected_type,
    CASE WHEN size_bytes = 0 THEN 'empty'
         WHEN size_bytes > 65536 THEN 'too_large'
         WHEN detected_type IS NULL THEN 'unsupported'
         WHEN lower(content_type) IS DISTINCT FROM detected_type THEN 'type_mismatch'
         ELSE 'valid' END AS verdict
FROM {UPLOADS}
"""

PROCESS_IMAGES = f"""
WITH RECURSIVE files AS (
    SELECT upload_id, hex(content) AS digits, coalesce(octet_length(content), 0) AS size_bytes,
        CASE WHEN digits LIKE '89504E470D0A1A0A%' THEN 'png'
             WHEN digits LIKE 'FFD8FF%' THEN 'jpeg' END AS image_format
    FROM {UPLOADS}
), segments(upload_id, rest) AS (
    SELECT upload_id, digits[5:] FROM files WHERE image_format = 'jpeg' AND digits LIKE '%FFD9'
    UNION ALL
    SELECT upload_id, CASE WHEN rest LIKE 'FFFF%' THEN rest[3:]
                           WHEN regexp_matches(rest, '^FF(01|D[0-8])') THEN rest[5:]
                           ELSE rest[5 + 2 * try_cast('0x' || rest[5:8] AS int):] END
    FROM segments WHERE rest LIKE 'FF%' AND NOT regexp_matches(rest, '^FF(C[^48C]|D9|DA)')
), sizes AS (
    SELECT upload_id, try_cast('0x' || rest[15:18] AS int) AS width,
        try_cast('0x' || rest[11:14] AS int) AS height
    FROM segments WHERE regexp_matches(rest, '^FFC[^48C].{{14}}')
    UNION ALL
    SELECT upload_id, try_cast('0x' || digits[33:40] AS int), try_cast('0x' || digits[41:48] AS int)
    FROM files WHERE image_format = 'png' AND digits[25:32] = '49484452'
        AND digits LIKE '%0000000049454E44AE426082'
)
SELECT upload_id, image_format, width IS NOT NULL AS readable, width, height, size_bytes
FROM files LEFT JOIN (FROM sizes WHERE width > 0 AND height > 0) USING (upload_id)
"""

ROLLING_IMAGE_ANALYTICS = f"""
SELECT timezone('UTC', uploaded_at)::date AS upload_date, channel,
    coalesce(image_format, 'other') AS image_format, count(*) AS uploads,
    count(*) FILTER (readable) AS readable_uploads, count(DISTINCT uploader_id) AS uploaders,
    sum(size_bytes)::bigint AS total_bytes, avg(width::bigint * height) AS mean_pixels
FROM {UPLOADS} JOIN ({PROCESS_IMAGES}) USING (upload_id)
WHERE uploaded_at > '2026-06-30 12:00:00+00' AND uploaded_at <= '2026-07-07 12:00:00+00'
GROUP BY ALL
"""

IMAGE_RETENTION_PURGE = f"""
FROM (
    SELECT unnest(['raw', 'metadata']) AS store_name, upload_id AS record_id, upload_id,
        uploaded_at AS retained_from
    FROM {UPLOADS}
    UNION
    SELECT 'attempts', attempt_id, upload_id, coalesce(uploaded_at, started_at)
    FROM image_attempts LEFT JOIN {UPLOADS} USING (upload_id)
) WHERE retained_from > '2026-06-30 12:00:00+00'
"""

_NUMBERED_ATTEMPTS = """(
    SELECT *, outcome IS DISTINCT FROM 'ok' AS failed, row_number() OVER tries AS attempt_no,
        count(*) FILTER (failed) OVER tries AS failures_so_far
    FROM (SELECT DISTINCT * FROM image_attempts)
    WINDOW tries AS (PARTITION BY upload_id ORDER BY started_at, attempt_id)
)"""

DEAD_LETTER_SPLIT = f"""
SELECT upload_id,
    CASE WHEN min(attempt_no) FILTER (NOT failed) <= 3 THEN 'processed'
         WHEN bool_or(NOT failed) THEN 'recovered'
         WHEN count(*) >= 3 THEN 'dead_letter' ELSE 'retrying' END AS state,
    count(*) AS attempts, count(*) FILTER (failed) AS failures,
    last(error_text ORDER BY attempt_no) FILTER (failed) AS last_error
FROM {_NUMBERED_ATTEMPTS} GROUP BY upload_id
"""

IMAGE_PROCESSING_HEALTH = f"""
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS attempts,
    count(*) FILTER (failed) AS failures, failures / attempts AS error_rate,
    count(*) FILTER (attempt_no = 3 AND failures_so_far = 3) AS dead_letter_arrivals
FROM {_NUMBERED_ATTEMPTS} GROUP BY hour_start
"""

IMAGE_QUEUE_BACKLOG = f"""
WITH checks AS (
    SELECT unnest(generate_series(date_trunc('hour', min(received_at)), max(received_at),
                                  INTERVAL 1 HOUR)) + INTERVAL 1 HOUR AS checked_at
    FROM image_uploads
), waits AS (
    SELECT received_at, coalesce(min(started_at), 'infinity') AS taken_at
    FROM {UPLOADS} LEFT JOIN image_attempts USING (upload_id) GROUP BY upload_id, received_at
)
SELECT checked_at, count(received_at) AS waiting,
    (epoch_us(checked_at) - epoch_us(min(received_at))) // 1000000 AS oldest_age_seconds
FROM checks LEFT JOIN waits ON received_at <= checked_at AND checked_at < taken_at
GROUP BY checked_at
"""

BROKER_CONSUMER_LAG = f"""
WITH positioned AS (
    SELECT broker.topic, broker.partition_no, broker.offset_no,
        timezone('UTC', received_at)::date AS received_date,
        epoch_us(received_at) - epoch_us(uploaded_at) AS micros,
        micros // 1000000 - (micros % 1000000 < 0)::int AS lag_seconds
    FROM {UPLOADS}
), gaps AS (
    SELECT *, offset_no - 1 - max(offset_no) OVER (
        PARTITION BY topic, partition_no ORDER BY offset_no
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM positioned WHERE COLUMNS(*) IS NOT NULL
)
SELECT topic, partition_no, received_date, count(*) AS messages,
    max(lag_seconds) AS max_lag_seconds, avg(lag_seconds) AS mean_lag_seconds,
    max(offset_no) AS last_offset, coalesce(sum(gap), 0)::bigint AS skipped_offsets
FROM gaps GROUP BY ALL
"""

_LIVE_PROCESSED = f"""(
    SELECT upload_id, object_key, uploaded_at, image_format, width, height, p.size_bytes
    FROM {UPLOADS} JOIN ({VALIDATE_UPLOADS}) USING (upload_id)
    JOIN ({PROCESS_IMAGES}) p USING (upload_id)
    WHERE verdict = 'valid' AND readable AND uploaded_at > '2026-06-30 12:00:00+00'
)"""

QUERY_LIVE_IMAGE_METADATA = f"""
SELECT object_key, upload_id, uploaded_at, image_format, width, height,
    count(*) OVER versions AS live_versions, (sum(size_bytes) OVER versions)::bigint AS live_bytes
FROM {_LIVE_PROCESSED} WHERE uploaded_at <= '2026-07-07 12:00:00+00'
WINDOW versions AS (PARTITION BY object_key)
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""

REDRIVE_DEAD_LETTERS = f"""
SELECT upload_id,
    CASE WHEN verdict IS NULL THEN 'missing'
         WHEN u.uploaded_at <= '2026-06-30 12:00:00+00' THEN 'expired'
         WHEN verdict <> 'valid' THEN 'rejected'
         WHEN p.uploaded_at IS NULL THEN 'dead_letter' ELSE 'processed' END AS outcome,
    attempts AS earlier_attempts, timezone('UTC', p.uploaded_at)::date AS upload_date,
    image_format, width, height
FROM ({DEAD_LETTER_SPLIT}) LEFT JOIN {UPLOADS} u USING (upload_id)
LEFT JOIN ({VALIDATE_UPLOADS}) USING (upload_id) LEFT JOIN {_LIVE_PROCESSED} p USING (upload_id)
WHERE state = 'dead_letter'
"""
