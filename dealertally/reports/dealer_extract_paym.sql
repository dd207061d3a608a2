-- uses: dealer_extracts
SELECT * EXCLUDE (topup_bonus, revshare_bonus, rebate_bonus) FROM dealer_extracts
WHERE bus_service_type = 'PAYM' AND event_type IN (SELECT eventtypeid FROM event_types)
