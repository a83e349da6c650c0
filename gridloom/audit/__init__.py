"""Pre-solve data quality checks for issues that would make a model incorrect or infeasible."""
