-- Distinct carrier and tail pairs, null and blank tails included.
SELECT DISTINCT Carrier, TailNum FROM on_time
