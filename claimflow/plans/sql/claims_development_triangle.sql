SELECT * FROM claims_development
