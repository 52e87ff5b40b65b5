WITH RECURSIVE members AS (
    SELECT DISTINCT split_part(line, ';', 1) AS portfolio, split_part(line, ';', 2) AS member
    FROM {{steps/body_lines}} WHERE folder = 'portfolios' AND line_no > 1 AND regexp_full_match(line, '[^;]+;[^;]+')
),
reached(portfolio, site_id, depth) USING KEY (portfolio, site_id) AS (
    SELECT portfolio, site_id, 1 FROM members JOIN sites ON site = member
    UNION ALL
    SELECT DISTINCT m.portfolio, r.site_id, r.depth + 1
    FROM reached AS r JOIN members AS m ON m.member = r.portfolio
    ANTI JOIN recurring.reached AS known ON known.portfolio = m.portfolio AND known.site_id = r.site_id
)
SELECT * FROM reached
