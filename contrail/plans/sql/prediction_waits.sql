-- From a request's first poll to the first one at or after its first stored result.
WITH a AS (SELECT UUID, min(written_at) AS answered_at FROM prediction_results GROUP BY UUID),
r AS (SELECT p.UUID, min(polled_at) AS first_poll, min(polled_at) FILTER (polled_at >= answered_at) AS seen_at
      FROM status_polls p LEFT JOIN a ON p.UUID = a.UUID GROUP BY p.UUID),
w AS (SELECT *, (epoch_us(seen_at) - epoch_us(first_poll)) / 1e6 AS wait FROM r)
SELECT CAST(date_trunc('month', first_poll) AS DATE) AS month, count(*) AS requests, count(*) FILTER (seen_at IS NULL) AS unanswered,
       avg(wait) AS mean_wait, max(wait) AS longest_wait
FROM w GROUP BY 1
