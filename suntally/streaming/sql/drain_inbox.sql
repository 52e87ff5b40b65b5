WITH hub AS MATERIALIZED (
    SELECT site_id, month_start, revision, file_id, zv_code, ts_utc
    FROM {{ingest_metering_wide}} AS w JOIN sites USING (zv_code) JOIN landed_files USING (file_id)
    JOIN {{steps/calendar}} AS c USING (ts_utc)
    QUALIFY rank() OVER (PARTITION BY site_id, month_start, revision ORDER BY modified_utc DESC, file_id DESC) = 1
),
latest_csv AS (
    SELECT site_id, p.* FROM {{pack_metering_months}} AS p JOIN sites USING (site) JOIN landed_files USING (file_id)
    QUALIFY rank() OVER (PARTITION BY site_id, month_start ORDER BY modified_utc DESC, file_id DESC) = 1
),
csv AS (
    SELECT site_id, month_start, file_id, unnest([1, 2, 3]) AS revision,
           len(unnest([total_v1, total_v2, total_v3])) AS n_hours
    FROM latest_csv
),
given AS (
    SELECT file_id FROM {{ingest_meter_files}}
    UNION ALL SELECT file_id FROM {{ingest_telemetry}}
    UNION ALL SELECT file_id FROM {{ingest_metering_csv}}
    UNION ALL SELECT file_id FROM {{ingest_metering_wide}}
    UNION ALL SELECT file_id FROM {{ingest_market_prices}}
    UNION ALL SELECT file_id FROM {{ingest_imbalance_prices}}
    UNION ALL SELECT file_id FROM {{ingest_tariffs}}
),
kept AS (
    SELECT file_id, 1 AS n FROM {{dedupe_meter_readings}}
    UNION ALL SELECT file_id, 1 FROM {{steps/added_samples}}
    UNION ALL SELECT file_id, max(n_hours) FROM csv ANTI JOIN hub USING (site_id, month_start, revision) GROUP BY ALL
    UNION ALL SELECT file_id, count(DISTINCT (zv_code, ts_utc)) FROM hub GROUP BY ALL
    UNION ALL SELECT unnest([market_file, imbalance_file]), unnest([2, 1]) FROM {{steps/written_prices}}
    UNION ALL SELECT file_id, 1 FROM {{ingest_tariffs}}
),
counted AS (
    SELECT file_id, string_split(folder, '/')[1] AS source, file_name,
           coalesce(n_rows, 0) AS n_rows, coalesce(n_kept, 0)::BIGINT AS n_kept
    FROM landed_files
    LEFT JOIN (SELECT file_id, count(*) AS n_rows FROM given GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, sum(n) AS n_kept FROM kept GROUP BY ALL) USING (file_id)
)
SELECT file_id, source, file_name,
       CASE WHEN source NOT IN (
                'meter', 'telemetry', 'metering_csv', 'metering_hub', 'market_prices', 'imbalance_prices', 'tariffs'
            ) THEN 'ignored'
            WHEN n_rows = 0 THEN 'rejected' WHEN n_kept = 0 THEN 'unused' ELSE 'loaded' END AS status,
       n_rows, n_kept
FROM counted
