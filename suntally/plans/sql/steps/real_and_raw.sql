SELECT * FROM {{steps/real}} AS a FULL JOIN {{steps/raw}} AS b USING (site_id, ts_utc, local_date)
