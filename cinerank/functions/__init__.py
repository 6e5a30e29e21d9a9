"""Column expressions built from Spark SQL functions only, so they stay in generated code."""
