"""Jobs binding the operators to the employment tables; each takes ``(spark, root)``."""
