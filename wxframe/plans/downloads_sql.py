"""Plain SQL statements of the fetch outcome jobs, for DuckDB over a view named ``downloads``.

A station file's first line is the 125 column names, each double-quoted, joined by commas;
the statements compare a body's first line (byte-order mark and carriage return removed) with
that text.
"""

from wxframe import schema as S

HEADER_TEXT = '"' + '","'.join(S.COLUMNS) + '"'

_FIRST_LINE = (
    "CASE WHEN content IS NULL THEN NULL ELSE regexp_replace(split_part(regexp_replace("
    "decode(content), '^' || chr(65279), ''), chr(10), 1), chr(13) || '$', '') END"
)

_STATION_FILE = f"(status = 200 AND coalesce({_FIRST_LINE} = '{HEADER_TEXT}', false))"

DOWNLOAD_OUTCOMES = f"""
SELECT download_id, url, status, outcome, outcome = 'ok' AS passed, octet_length(content) AS bytes
FROM (SELECT *, CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_error'
                     WHEN {_STATION_FILE} THEN 'ok' ELSE 'not_csv' END AS outcome
      FROM downloads) d
"""

LATEST_SUCCESSFUL_DOWNLOADS = f"""
SELECT url, arg_max(download_id, (fetched_at, download_id)) FILTER (WHERE good) AS download_id,
       max(fetched_at) FILTER (WHERE good) AS fetched_at,
       arg_max(name, (fetched_at, download_id)) FILTER (WHERE good) AS name,
       count(*) AS attempts, count(*) FILTER (WHERE good) AS successes
FROM (SELECT *, {_STATION_FILE} AS good FROM downloads) d
GROUP BY url HAVING count(*) FILTER (WHERE good) > 0
"""

PACK_ARCHIVES = """
SELECT l.year, CAST(l.year AS VARCHAR) || '_data.zip' AS archive, d.name AS member,
       arg_max(d.download_id, (d.fetched_at, d.download_id)) AS download_id,
       arg_max(octet_length(d.content), (d.fetched_at, d.download_id)) AS bytes
FROM downloads d JOIN listings l USING (page_id)
WHERE d.status = 200 AND d.content IS NOT NULL
GROUP BY 1, 2, 3
"""
