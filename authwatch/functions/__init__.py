"""Column expressions used inside the jobs. All run JVM-side; none is a Python UDF."""
