"""``DataFrame -> DataFrame`` building blocks: cleaning, joins, aggregation,
ranking, skew handling, landing-file parsing and data generation."""
