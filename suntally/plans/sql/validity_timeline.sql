WITH ranges AS (
    SELECT * FROM (
        SELECT 'tariff' AS register, site_id::VARCHAR AS subject, 0 AS channel, tariff_id AS id, valid_from, valid_to
        FROM tariffs
        UNION ALL SELECT 'meter_point', serial_number, parameter_number, point_id, valid_from, valid_to FROM meter_points
    )
    WHERE valid_from <= valid_to
),
cuts AS (SELECT DISTINCT register, subject, channel, unnest([valid_from, valid_to + 1]) AS first_date FROM ranges),
slices AS (
    SELECT *, lead(first_date) OVER (PARTITION BY register, subject, channel ORDER BY first_date) - 1 AS last_date
    FROM cuts QUALIFY last_date IS NOT NULL
),
decided AS (
    SELECT register, subject, channel, first_date, last_date,
           arg_max(id, (valid_from, id)) FILTER (first_date BETWEEN valid_from AND valid_to) AS winner_id,
           count(*) FILTER (first_date BETWEEN valid_from AND valid_to) AS n_ranges
    FROM slices JOIN ranges USING (register, subject, channel)
    GROUP BY register, subject, channel, first_date, last_date
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY register, subject, channel ORDER BY first_date)
              - row_number() OVER (PARTITION BY register, subject, channel, winner_id ORDER BY first_date) AS stretch
    FROM decided
)
SELECT register, subject, channel, min(first_date) AS first_date, max(last_date) AS last_date, winner_id,
       max(n_ranges) AS max_ranges
FROM numbered GROUP BY register, subject, channel, winner_id, stretch
