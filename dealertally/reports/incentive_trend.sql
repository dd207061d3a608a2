-- uses: monthly_labels
WITH dated AS (
    SELECT * FROM incentives JOIN monthly_labels USING (period)
), listed AS (
    SELECT feed, partner_code, period, month_start, sum(incentive_amount)::DECIMAL(28, 4) AS current_month
    FROM dated
    WHERE regexp_full_match(upper(trim(incentive_name, ' ')), 'IR_MCAL_IP_(' || concat_ws('|',
        'CMH[AU]_DEVICE', 'CM[HS][AU]_(RECURRING|TARIFF)', 'C[VMH]H[AU]_(ADDON_)?MRC(SHARE|SUBSIDY)COMMISSION',
        'CVH[AU]_HANDSETBONUS', 'C[MH]H[AU]_DEVICEBONUS', 'CVHA_USIM', 'CVS[AU](_ADDON)?',
        '(MANUAL_ADJUSTMENT|VOLUME_ADJUSTMENT_BP)(_MBB|_HBB)?', 'ADVANCE_ADJUSTMENT', 'PAYG_ITU_TOTALREBATE',
        'PAYG_NONITU_(REBATE|REVSHARE|TOPUP1)') || ')')
    GROUP BY ALL
), everything AS (
    SELECT feed, partner_code, month_start, sum(incentive_amount)::DECIMAL(28, 4) AS amount FROM dated GROUP BY ALL
)
SELECT feed, partner_code, period, current_month,
       (sum(current_month) OVER (PARTITION BY feed, partner_code, date_trunc('quarter', month_start)
                                 ORDER BY month_start))::DECIMAL(28, 4) AS qtd,
       (sum(current_month) OVER (PARTITION BY feed, partner_code, year(month_start)
                                 ORDER BY month_start))::DECIMAL(28, 4) AS ytd,
       earlier.*
FROM listed l, LATERAL (
    SELECT max(amount) FILTER (back = 1) AS month_1, max(amount) FILTER (back = 2) AS month_2,
           max(amount) FILTER (back = 3) AS month_3
    FROM (SELECT amount, date_diff('month', e.month_start, l.month_start) AS back
          FROM everything e WHERE e.feed = l.feed AND e.partner_code = l.partner_code)
) earlier
