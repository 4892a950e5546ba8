"""Row-level expressions, built as Spark SQL strings so that they run inside the JVM."""
