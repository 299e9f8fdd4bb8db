-- Listed releases with an accepted body; the earliest accepted download wins.
WITH accepted AS (
    SELECT p.payload_id, p.table_id, p.updated, p.fetched_at, octet_length(p.content) AS n_bytes
    FROM release_payloads p LEFT JOIN source_tables s USING (table_id)
    WHERE coalesce(p.content[1:strlen(CASE coalesce(s.layout, 'geo_commodity')
           WHEN 'geo_commodity' THEN '"Geolocation","Commodity",'
           WHEN 'geo_type' THEN '"Geolocation","Type",'
           WHEN 'commodity_geo' THEN '"Commodity","Geolocation",'
           WHEN 'geo_species' THEN '"Geolocation","Species",'
           WHEN 'geo_description' THEN '"Geolocation","Commodity Description",' END)]
        = (CASE coalesce(s.layout, 'geo_commodity')
           WHEN 'geo_commodity' THEN '"Geolocation","Commodity",'
           WHEN 'geo_type' THEN '"Geolocation","Type",'
           WHEN 'commodity_geo' THEN '"Commodity","Geolocation",'
           WHEN 'geo_species' THEN '"Geolocation","Species",'
           WHEN 'geo_description' THEN '"Geolocation","Commodity Description",' END)::BLOB, false)
), listed AS (
    SELECT DISTINCT regexp_replace(l.id, '\.px$', '') AS table_id,
           replace(replace(l.updated, '-', ''), ':', '') AS updated
    FROM table_listing l
    LEFT JOIN source_tables s ON s.table_id = regexp_replace(l.id, '\.px$', '')
    WHERE l.type = 't' AND l.updated IS NOT NULL
      AND (l.folder = 'DB/2M/RP2018' OR s.table_id IS NOT NULL)
), ranked AS (
    SELECT a.*, row_number() OVER (PARTITION BY a.table_id, a.updated ORDER BY a.fetched_at, a.payload_id) AS r
    FROM accepted a JOIN listed USING (table_id, updated)
)
SELECT table_id, updated, strptime(updated, '%Y%m%dT%H%M%S') AS released_at,
       'raw/table=' || table_id || '/updated=' || updated || '.csv' AS path,
       payload_id, fetched_at, n_bytes
FROM ranked WHERE r = 1
