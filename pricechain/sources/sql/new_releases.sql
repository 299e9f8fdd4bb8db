-- Releases the latest listing offers that have no accepted body yet.
WITH latest AS (
    SELECT *, max(polled_at) OVER (PARTITION BY folder, id) AS last_poll
    FROM table_listing WHERE type = 't' AND updated IS NOT NULL
), offered AS (
    SELECT DISTINCT l.folder, regexp_replace(l.id, '\.px$', '') AS table_id,
           replace(replace(l.updated, '-', ''), ':', '') AS updated,
           coalesce(s.kind, 'retail') AS kind, s.table_id AS registered
    FROM latest l LEFT JOIN source_tables s ON s.table_id = regexp_replace(l.id, '\.px$', '')
    WHERE l.polled_at = l.last_poll
), accepted AS (
    SELECT payload_id, table_id, updated FROM (__VALIDATE_PAYLOADS__) WHERE accepted
)
SELECT folder, table_id, updated, kind
FROM offered o
WHERE (folder = 'DB/2M/RP2018' OR registered IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.table_id = o.table_id AND a.updated = o.updated)
