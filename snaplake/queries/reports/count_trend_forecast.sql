WITH groups AS (
    SELECT *, row_number() OVER (ORDER BY brewery_type, country) AS number
    FROM (SELECT DISTINCT brewery_type, country FROM silver_listings)
), series AS MATERIALIZED (
    SELECT number, day - max(day) OVER () AS x, CAST(coalesce(count, 0) AS DOUBLE) AS y
    FROM (SELECT *, unnest((SELECT list(process_date) FROM snapshot_dates)) AS day FROM groups) g
    LEFT JOIN snapshot_counts c
      ON c.process_date = day
     AND c.brewery_type IS NOT DISTINCT FROM g.brewery_type
     AND c.country IS NOT DISTINCT FROM g.country
), slopes AS (
    SELECT number, coalesce(median((b.y - a.y) / (b.x - a.x)) FILTER (a.x < b.x), 0) AS slope
    FROM series a JOIN series b USING (number)
    GROUP BY number
), forecasts AS (
    SELECT number, slope, median(y + slope * (7 - x)) AS forecast
    FROM series JOIN slopes USING (number)
    GROUP BY number, slope
)
SELECT brewery_type, country, slope,
       CASE WHEN abs(forecast) < 1e-9 THEN 0 ELSE forecast END AS forecast,
       (SELECT max(process_date) + 7 FROM silver_listings) AS forecast_date
FROM groups JOIN forecasts USING (number)
