-- Rows fed and flights stored per month.
SELECT CAST(date_trunc('month', FlightDate) AS DATE) AS month, count(*) AS feed_rows, count(DISTINCT FlightId) AS stored_rows
FROM on_time GROUP BY 1
