-- Landed releases with kind, recency rank per table and whether the models read them.
WITH landed AS (
__INGEST_RELEASES__
), ranked AS (
    SELECT l.table_id, l.updated, l.released_at, coalesce(s.kind, 'retail') AS kind,
           CAST(rank() OVER (PARTITION BY l.table_id ORDER BY l.updated DESC) AS INTEGER) AS snapshot_rank
    FROM landed l LEFT JOIN source_tables s USING (table_id)
)
SELECT *, snapshot_rank <= CASE WHEN kind = 'cpi' THEN 1 ELSE 2 END AS kept FROM ranked
