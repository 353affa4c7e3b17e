SELECT msisdn, total_call_og AS total_call_og_v2, total_duration_og AS total_duration_og_v2 FROM call_usage WHERE source_file = 'extract/other/call_sms_201911_v2.csv'
