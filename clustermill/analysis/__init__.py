"""Analyses of completed runs that produce a study's report tables and figure data.

Functions that take run records expect typed input (see ``sources.metrics.typed_records``) and tolerate duplicates.
Names are matched exactly, and ties for the best record are broken by the lowest ``run_seq``.
"""
