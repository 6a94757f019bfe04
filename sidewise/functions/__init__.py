"""Column expressions that use only Spark's built-in functions, so they run entirely in the JVM."""
