WITH p AS (SELECT key, CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(value, 'T', ' ') AS TIMESTAMP) END AS written_at FROM kv_pairs WHERE suffix(key, ':timestamp'))
SELECT key, written_at, strftime(written_at, '%Y-%m-%dT%H:%M:%S.%f') AS iso FROM p
