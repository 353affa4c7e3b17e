SELECT msisdn, month, coalesce(total_call_og, 0) AS total_call_og, coalesce(total_duration_og, 0) AS total_duration_og,
  coalesce(total_sms_og, 0) AS total_sms_og, coalesce(total_call_ic, 0) AS total_call_ic, coalesce(total_duration_ic, 0) AS total_duration_ic,
  CASE WHEN data_volume_mb IS NULL OR isnan(data_volume_mb) THEN 0.0::DOUBLE ELSE data_volume_mb END AS data_volume_mb, source_file
FROM call_usage
