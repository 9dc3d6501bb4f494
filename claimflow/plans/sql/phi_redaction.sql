SELECT id, 'REDACTED' AS patient_name, 'REDACTED' AS patient_dob, gender, source_file FROM patient_records
