"""The shop's jobs, one function per job taking ``(spark, base_dir)`` and returning a DataFrame."""
