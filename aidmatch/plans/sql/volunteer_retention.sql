WITH weeks AS (
    SELECT volunteer_no, date_trunc('week', make_timestamp(epoch_us(created_ts)))::DATE AS monday
    FROM feed_offers
    WHERE volunteer_no IS NOT NULL
), cohorts AS (
    SELECT volunteer_no, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS size
    FROM weeks
    GROUP BY volunteer_no
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT volunteer_no) AS active,
       count(DISTINCT volunteer_no) / any_value(size) AS retention
FROM weeks JOIN cohorts USING (volunteer_no)
GROUP BY ALL
