-- Stored rows with the most frequent spelling of each canonical city name.
WITH names AS (SELECT city, count(*) AS rows, lower(regexp_replace(nfc_normalize(city), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical FROM observations GROUP BY city),
best AS (SELECT canonical, city AS spelling FROM names QUALIFY row_number() OVER (PARTITION BY canonical ORDER BY rows DESC, city) = 1)
SELECT o.* REPLACE (b.spelling AS city)
FROM observations o JOIN names n ON o.city = n.city JOIN best b ON n.canonical = b.canonical
