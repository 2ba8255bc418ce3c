"""Column expressions composed of Spark built-ins, so they run entirely in the JVM."""
