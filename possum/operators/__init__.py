"""DataFrame-to-DataFrame operators: loads, checks, joins, aggregates, documents, queries."""
