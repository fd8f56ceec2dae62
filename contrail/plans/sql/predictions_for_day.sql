-- Stored results with Timestamp in [2016-01-02, 2016-01-03) UTC.
SELECT * FROM prediction_results
WHERE Timestamp >= TIMESTAMPTZ '2016-01-02 00:00:00+00' AND Timestamp < TIMESTAMPTZ '2016-01-03 00:00:00+00'
