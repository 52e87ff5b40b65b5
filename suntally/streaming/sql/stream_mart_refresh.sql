WITH touched AS (SELECT DISTINCT site_id, local_date FROM {{steps/site_device_hours}} WHERE kind = 'power_meter'),
mart_hours AS (
    SELECT site_id, ts_utc, yield_kwh AS y, real_kwh AS f
    FROM (SELECT * FROM {{site_live_yield}} WHERE kind = 'power_meter') AS l
    FULL JOIN (SELECT * FROM {{steps/real}} AS r SEMI JOIN touched USING (site_id, local_date)) AS p
    USING (site_id, ts_utc)
)
SELECT * FROM {{steps/mart_columns}}
