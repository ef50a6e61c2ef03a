"""DataFrame operators: validation, joins, reports, the revenue model and demand planning."""
