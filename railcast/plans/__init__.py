"""End-to-end jobs over the landed tables; each takes ``(spark, root)``."""
