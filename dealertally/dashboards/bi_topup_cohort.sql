-- uses: topup_cohort, last_six_months
SELECT * FROM topup_cohort JOIN last_six_months USING (period)
