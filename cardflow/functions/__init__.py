"""Column-level transforms: each takes and returns Spark Columns, runs inside
the JVM and does no I/O, so batch and streaming plans share them."""
