SELECT *, line AS line_number, subline AS subline_number, upper(trim(credit_type, ' ')) AS type_code,
       coalesce(upper(trim(ga1_event_description, ' ')), '') AS description_code
FROM credits
