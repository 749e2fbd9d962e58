-- (city, timestamp) pairs stored more than once.
SELECT city, timestamp, count(*) AS row_count FROM observations
GROUP BY city, timestamp HAVING count(*) > 1
ORDER BY row_count DESC, city, timestamp
