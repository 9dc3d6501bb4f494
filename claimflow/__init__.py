"""claimflow: a Spark-native lakehouse for medical insurance claims.

Raw FHIR claim and patient records, HL7 v2 admission messages and lab-result
CSV files land in a raw zone. claimflow types, validates, redacts and
de-duplicates them (bronze -> silver), upserts late corrections into a table
partitioned by service month, gates publication on declarative data-quality
rules, and rebuilds aggregate tables (gold) for analysts.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
