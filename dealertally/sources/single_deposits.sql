SELECT DISTINCT * EXCLUDE (feed) FROM deposits
