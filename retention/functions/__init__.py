"""Column expressions shared by the operators; all run inside the JVM except
the Unicode normaliser, which is an Arrow-batched pandas UDF."""
