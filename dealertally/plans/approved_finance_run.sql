-- uses: next_approval, outbound_credits, finance_feed
SELECT period, source_file, '000001' AS payment_run_no, finance_feed.* EXCLUDE (payment_run_no, insert_ts)
FROM finance_feed
JOIN (SELECT DISTINCT payment_run_no, period FROM outbound_credits) USING (payment_run_no)
JOIN next_approval USING (period)
