"""Historical turnover reports and headcount projections."""
