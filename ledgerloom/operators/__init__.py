"""DataFrame operators: contracts, lookups, routing, retention, versions and reports."""
