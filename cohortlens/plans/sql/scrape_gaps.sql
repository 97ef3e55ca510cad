WITH s AS (SELECT DISTINCT instance, scraped_at FROM run_listings),
n AS (SELECT instance, scraped_at AS gap_start, lead(scraped_at) OVER (PARTITION BY instance ORDER BY scraped_at) AS gap_end FROM s)
SELECT instance, gap_start, gap_end,
       CAST(round((epoch_us(gap_end) - epoch_us(gap_start)) / 30000000.0) AS BIGINT) - 1 AS missing_scrapes
FROM n WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 45000000
