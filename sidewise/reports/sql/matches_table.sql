-- The stored matches, with their times in UTC.
SELECT * REPLACE (
  make_timestamp(epoch_us(scheduled)) AS scheduled,
  make_timestamp(epoch_us(started)) AS started,
  make_timestamp(epoch_us(updated_at)) AS updated_at)
FROM stored_matches
