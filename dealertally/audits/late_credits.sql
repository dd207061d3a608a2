-- uses: coded_credits, approval_subjects, period_calendar
SELECT period, partner_code, approved_at, NULL::TIMESTAMPTZ AS paid_at, count(*) AS credit_count,
       sum(coalesce(credit_amount, 0))::DECIMAL(28, 4) AS credit_total, max(credit_generated_date) AS last_generated
FROM (SELECT DISTINCT * EXCLUDE (feed) FROM coded_credits)
JOIN (SELECT period_name AS period, max(mail_received_time) AS approved_at
      FROM approval_subjects a JOIN period_calendar ON label = a.period GROUP BY period_name) USING (period)
WHERE credit_generated_date > approved_at AND description_code <> 'VOLUME CNT'
  AND NOT regexp_full_match(coalesce(type_code, ''), 'CT_PAYG_(ITU|ITU_EXTRA|NONITU_TOPUP[12]?_AMOUNT)')
GROUP BY ALL
