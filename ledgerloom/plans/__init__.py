"""Jobs built from the operators: ingest, data quality, retention and reports."""
