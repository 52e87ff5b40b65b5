-- The filled cells of the time-by-plant matrices.
SELECT measure, site, ts_utc, (round_even(100 * dividend / divisor, 0)::BIGINT * 0.01)::DECIMAL(18,2) AS ratio
FROM (
    SELECT site, ts_utc, unnest(['factor', 'real_ratio', 'raw_ratio']) AS measure,
           unnest([real_kwh, yield_kwh, yield_kwh]) AS dividend, unnest([raw_kwh, real_kwh, raw_kwh]) AS divisor
    FROM {{steps/real_and_raw}} AS f JOIN sites USING (site_id)
    LEFT JOIN {{stitch_actuals}} AS y USING (site_id, ts_utc)
)
WHERE dividend IS NOT NULL AND divisor <> 0
