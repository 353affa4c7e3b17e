SELECT msisdn AS MSISDN, month AS MONTH, CASE WHEN total_duration_og IS NULL OR total_call_og IS NULL THEN NULL WHEN total_duration_og = 0 OR total_call_og = 0 THEN 0.0::DOUBLE ELSE floor((total_duration_og)::DOUBLE / (total_call_og) * 100 + 0.5) / 100 END AS TOTAL_DURATION_OG_PER_TOTAL_CALL_OG FROM call_usage
