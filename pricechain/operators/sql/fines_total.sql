-- Total fines on suspects per claimed item or category, and the latest date.
SELECT staple, sum(fine_php) AS total, max(source_date) AS latest, count(*) AS fines
FROM claims
WHERE role = 'suspect' AND fine_php IS NOT NULL
GROUP BY staple
