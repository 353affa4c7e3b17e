SELECT msisdn, total_call_og, total_duration_og FROM call_usage
