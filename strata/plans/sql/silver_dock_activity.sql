WITH newest AS (
    SELECT DISTINCT ON (dock_id) * EXCLUDE (_ingested_at)
    FROM raw_dock_activity
    WHERE dock_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
),
tidy AS (
    SELECT * REPLACE (
        upper(trim(activity_type, ' ')) AS activity_type,
        try_cast(trim(arrived_at) AS timestamp) AS arrived_at,
        try_cast(trim(departed_at) AS timestamp) AS departed_at
    )
    FROM newest
)
SELECT
    *,
    arrived_at::date AS activity_date,
    hour(arrived_at)::int AS activity_hour,
    if(duration_minutes > 0, num_pallets / (duration_minutes / 60), NULL) AS pallets_per_hour,
    activity_type = 'INBOUND_RECEIVE' AS is_inbound
FROM tidy
