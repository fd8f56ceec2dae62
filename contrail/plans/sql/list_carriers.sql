-- Every carrier that flies.
SELECT DISTINCT Carrier FROM on_time
