-- Claims about each basket item or its category, newest first; a claim matching both counts once.
WITH matched AS (
    SELECT s.staple AS item, c.*
    FROM staples s JOIN claims c ON c.staple = s.staple OR c.staple = s.category
)
SELECT item, staple, role, suspect, claim, stage, status, source_name, source_url, source_date, checked,
       fine_php,
       row_number() OVER (PARTITION BY item ORDER BY source_date DESC NULLS LAST, claim) AS rank
FROM matched
