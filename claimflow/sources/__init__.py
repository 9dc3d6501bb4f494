"""Readers and parsers for the raw feeds: claim JSON, FHIR patients, HL7 v2
messages, lab CSV files and the landing-zone listing."""
