-- The instant of each distinct readable text in the relation time_texts.
SELECT DISTINCT text, make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ))) AS instant
FROM time_texts
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
