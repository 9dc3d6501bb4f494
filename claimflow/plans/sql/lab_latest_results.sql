SELECT result_id, patient_id, order_id, test_code, test_name, result_value, unit, reference_range, abnormal_flag,
       collected_at, reported_at, result_status, source_file, value_num, collected_ts, reported_ts
FROM labs_latest
