SELECT site_id, ts_utc, local_date, hour_no, yield_version, yield_kwh
FROM {{steps/yields}} AS y JOIN {{steps/calendar}} AS c USING (ts_utc)
