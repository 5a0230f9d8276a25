"""DataFrame operators: conforming, merging, enrichment, reports and checks."""
