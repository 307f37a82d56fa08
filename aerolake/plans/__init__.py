"""Jobs: each reads the tables under a data root, runs its operators and returns a DataFrame.

Every job takes ``(spark, data_root)``. Jobs that store a layer write under the
session's warehouse folder (see :mod:`aerolake.sources.storage`).
"""
