-- Stored spellings sharing a canonical form (NFC, stripped, lower case) with another.
WITH names AS (SELECT city, count(*) AS rows FROM observations GROUP BY city),
canon AS (SELECT lower(regexp_replace(nfc_normalize(city), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical, city, rows FROM names)
SELECT canonical, city, rows FROM canon
WHERE canonical IN (SELECT canonical FROM canon GROUP BY canonical HAVING count(*) >= 2)
