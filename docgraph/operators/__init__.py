"""DataFrame operators: graph mapping, upserts, lookups, reports and graph algorithms."""
