-- uses: dealer_extracts
SELECT * FROM dealer_extracts WHERE bus_service_type = 'PAYG' AND event_type IN (SELECT eventtypeid FROM event_types)
