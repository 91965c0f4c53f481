"""Column functions built from Spark SQL functions."""
