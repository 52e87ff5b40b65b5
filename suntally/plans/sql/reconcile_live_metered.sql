SELECT site_id, kind, local_date, count(*) AS n_hours, sum(l.yield_kwh)::BIGINT AS live_kwh,
       sum(m.yield_kwh)::BIGINT AS metered_kwh, sum(abs(l.yield_kwh - m.yield_kwh))::BIGINT AS abs_gap_kwh,
       max(abs(l.yield_kwh - m.yield_kwh)) AS max_gap_kwh,
       100 * sum(l.yield_kwh - m.yield_kwh)::DOUBLE / nullif(sum(m.yield_kwh), 0) AS gap_pct
FROM {{site_live_yield}} AS l JOIN {{metered_yield}} AS m USING (site_id, ts_utc)
GROUP BY ALL
