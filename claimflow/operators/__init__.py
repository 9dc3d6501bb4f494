"""DataFrame -> DataFrame operators for the claims lakehouse."""
