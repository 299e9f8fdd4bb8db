-- Acceptance of every downloaded body by the header bytes of its table's layout.
WITH expected AS (
    SELECT p.payload_id, p.table_id, p.updated, p.content,
           coalesce(s.layout, 'geo_commodity') AS expected_layout
    FROM release_payloads p LEFT JOIN source_tables s USING (table_id)
), prefixed AS (
    SELECT *, CASE expected_layout
           WHEN 'geo_commodity' THEN '"Geolocation","Commodity",'
           WHEN 'geo_type' THEN '"Geolocation","Type",'
           WHEN 'commodity_geo' THEN '"Commodity","Geolocation",'
           WHEN 'geo_species' THEN '"Geolocation","Species",'
           WHEN 'geo_description' THEN '"Geolocation","Commodity Description",' END AS prefix
    FROM expected
), judged AS (
    SELECT *, coalesce(content[1:strlen(prefix)] = prefix::BLOB, false) AS accepted FROM prefixed
)
SELECT payload_id, table_id, updated, expected_layout, accepted,
       CASE WHEN accepted THEN NULL
            WHEN regexp_matches(decode(content[1:200]), '^\s*<') THEN 'html'
            ELSE 'layout' END AS reason
FROM judged
