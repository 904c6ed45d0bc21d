"""Plain SQL statement of the archive version job, for DuckDB over a view named ``archives``."""

LATEST_ARCHIVE_VERSIONS = """
WITH w AS (
  SELECT archive, arg_max(archive_id, (created_at, archive_id)) AS archive_id, count(*) AS versions
  FROM archives GROUP BY archive
)
SELECT w.archive, w.archive_id, a.year, a.created_at, w.versions,
       coalesce((SELECT list(x.archive_id ORDER BY x.archive_id) FROM archives x
                 WHERE x.archive = w.archive AND x.archive_id <> w.archive_id), []::BIGINT[]) AS replaced
FROM w JOIN archives a ON a.archive_id = w.archive_id
"""
