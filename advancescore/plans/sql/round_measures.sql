SELECT msisdn AS MSISDN, month AS MONTH, CASE WHEN isnan(data_volume_mb) THEN data_volume_mb ELSE floor(data_volume_mb * 1 + 0.5) / 1 END AS DATA_VOLUME_MB FROM call_usage
