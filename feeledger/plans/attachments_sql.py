"""DuckDB SQL reference queries for the attachment jobs."""

from feeledger.plans.shared_sql import LATEST_UPLOADS, UPLOAD_LINK, VALIDATION_CTES

STORED_ATTACHMENTS = f"""
WITH {LATEST_UPLOADS}
SELECT submission_id, upload_id, file_link, octet_length(content) AS size_bytes,
       sha256(content) AS sha256
FROM latest_uploads
"""

DISTINCT_CONTENTS = """
SELECT sha256(content) AS sha256, octet_length(content) AS size_bytes, count(*) AS upload_count,
       count(DISTINCT submission_id) AS submission_count,
       first(upload_id ORDER BY uploaded_at, upload_id) AS first_upload_id,
       octet_length(content) * (count(*) - 1) AS saved_bytes
FROM uploads GROUP BY content
"""

LINK_COLLISIONS = f"""
WITH linked AS (
    SELECT *, {UPLOAD_LINK} AS file_link, first_value(upload_id) OVER newest_first AS survivor,
           content <> first_value(content) OVER newest_first AS lost
    FROM uploads
    WINDOW newest_first AS (PARTITION BY {UPLOAD_LINK} ORDER BY uploaded_at DESC, upload_id DESC))
SELECT file_link, count(*) AS upload_count, count(DISTINCT content) AS content_count,
       survivor AS surviving_upload_id, count(*) FILTER (lost) AS lost_uploads,
       count(DISTINCT submission_id) FILTER (lost) AS affected_submissions
FROM linked GROUP BY file_link, survivor HAVING content_count > 1
"""

UNUSED_UPLOADS = f"""
WITH {VALIDATION_CTES}, {LATEST_UPLOADS}
SELECT upload_id, submission_id,
       CASE WHEN status IS NULL THEN 'no_submission' WHEN NOT is_latest THEN 'superseded'
            ELSE 'rejected' END AS reason,
       octet_length(content) AS size_bytes
FROM (SELECT *, upload_id IN (SELECT upload_id FROM latest_uploads) AS is_latest FROM uploads)
LEFT JOIN verdicts USING (submission_id)
WHERE NOT is_latest OR status IS DISTINCT FROM 'ok'
"""
