"""Runnable jobs: each reads the named tables under a root folder and returns
its result as a DataFrame.  Signature: ``job(spark, root, **params)``."""
