-- The photo lists as read.
SELECT TailNum, Images FROM aircraft_images
