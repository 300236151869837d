"""Column functions for mappings. All are native Spark expressions that run entirely in the JVM."""
