"""DataFrame-level operators: ranking, joins, splits, profiles, metrics, scoring, monitoring."""
