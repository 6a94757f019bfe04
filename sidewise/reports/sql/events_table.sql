-- The stored events, with their times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(start)) AS start, make_timestamp(epoch_us("end")) AS "end")
FROM stored_events
