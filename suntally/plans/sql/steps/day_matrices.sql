-- Lays the hourly kwh of series out by day of the month.
SELECT * FROM (
    SELECT site_id, scenario, date_trunc('month', local_date)::DATE AS month_start,
           unnest(['generation', 'consumption']) AS measure, site, strftime(local_date, 'day_%d') AS day,
           unnest([sum(greatest(kwh, 0)), sum(least(kwh, 0))])::BIGINT AS total
    FROM series JOIN sites USING (site_id)
    GROUP BY site_id, scenario, site, local_date
)
PIVOT (max(total) FOR day IN (
    'day_01', 'day_02', 'day_03', 'day_04', 'day_05', 'day_06', 'day_07', 'day_08', 'day_09', 'day_10', 'day_11',
    'day_12', 'day_13', 'day_14', 'day_15', 'day_16', 'day_17', 'day_18', 'day_19', 'day_20', 'day_21', 'day_22',
    'day_23', 'day_24', 'day_25', 'day_26', 'day_27', 'day_28', 'day_29', 'day_30', 'day_31'
))
