SELECT * EXCLUDE (message) FROM hl7
