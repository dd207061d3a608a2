WITH working AS (
    SELECT calendar_date FROM holiday_calendar WHERE holidayflag = 'N'
), started AS (
    SELECT source_file, landed_ts, clock::DATE AS local_date,
           CASE WHEN clock::TIME < TIME '13:30' AND clock::DATE IN (FROM working) THEN landed_ts
                ELSE ((SELECT min(calendar_date) FROM working WHERE calendar_date > clock::DATE) + TIME '00:01')
                     AT TIME ZONE 'Europe/London' END AS start_ts
    FROM (SELECT *, landed_ts AT TIME ZONE 'Europe/London' AS clock FROM approval_emails)
)
SELECT *, (epoch_us(start_ts) - epoch_us(landed_ts)) // 1000000 AS wait_seconds FROM started
