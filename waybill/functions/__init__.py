"""Row-level cleaning rules and measures, all implemented as built-in Spark expressions."""
