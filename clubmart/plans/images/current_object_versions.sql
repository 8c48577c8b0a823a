-- The current version of each object, with the number and size of its live versions.
SELECT object_key, newest.upload_id, newest.uploaded_at, newest.image_format, newest.width,
    newest.height, live_versions, live_bytes
FROM (
    SELECT object_key, max(struct(uploaded_at, upload_id, image_format, width, height)) AS newest,
        count(*) AS live_versions, sum(size_bytes) AS live_bytes
    FROM image_metadata
    GROUP BY object_key
)
