"""Named jobs: each reads the input tables of a data folder and returns its result.

Every public job takes ``(spark, data_dir)`` and returns a ``DataFrame``.  Jobs
that publish tables write them under a fresh run folder inside the session's
checkpoint directory and return what they wrote, read back.
"""
