"""Operators shared by the reports: current versions, joins, ranking, shares, quantiles."""
