-- The flight table as read.
SELECT * FROM on_time
