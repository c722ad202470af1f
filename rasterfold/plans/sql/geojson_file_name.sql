SELECT 'snowmap_' || strftime(make_timestamp(CAST(state_ts * 1000000 AS BIGINT)), '%Y%m%d_%H%M') || '.json' AS name FROM state_manifest
