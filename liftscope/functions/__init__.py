"""Row-level expression builders. Each takes and returns Spark SQL strings, so they can be composed."""
