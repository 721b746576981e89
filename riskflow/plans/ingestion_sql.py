"""DuckDB queries for the ingestion results that don't require CSV parsing."""

UPLOAD_CHECKSUMS = """
SELECT upload_id, strlen(csv_text) AS size_bytes, sha256(csv_text) AS checksum,
       count(*) OVER (PARTITION BY client_id, csv_text) AS copies,
       first_value(upload_id) OVER (PARTITION BY client_id, csv_text ORDER BY received_at, upload_id) AS first_upload_id
FROM csv_uploads
"""
