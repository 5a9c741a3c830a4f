"""Predefined queries over a directory of input tables.

Each plan takes ``(spark, data_dir)``, applies the defaults in ``spatewatch.defaults`` and returns
a DataFrame. Plans that run a job write to a scratch directory; call the job directly to persist
its output. If a plan can be expressed in SQL, ``sql/`` holds the equivalent query under its name.
"""
