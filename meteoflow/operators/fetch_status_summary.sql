-- Distinct landed calls and calls with a body by source, status and attempts.
WITH calls AS (
  SELECT DISTINCT 'geocode' AS source, response_id, status, attempts, body IS NOT NULL AS has_body FROM geocode_responses
  UNION ALL
  SELECT DISTINCT 'forecast' AS source, response_id, status, attempts, body IS NOT NULL AS has_body FROM forecast_responses
)
SELECT source, status, attempts, count(*) AS responses, count(*) FILTER (WHERE has_body) AS with_body
FROM calls GROUP BY source, status, attempts
