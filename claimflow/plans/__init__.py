"""Runnable jobs and named queries over a folder of landed tables.

Each query function takes a session and the folder holding the raw tables
(``claim_records.parquet``, ``patient_records.parquet``, ``hl7_messages.parquet``,
``lab_results.parquet``, ``landed_files.parquet``) and returns a DataFrame.
"""
