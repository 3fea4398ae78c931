"""DataFrame operators: transaction metrics, quantiles, statistics, joins and projections."""
