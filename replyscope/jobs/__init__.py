"""Runnable jobs: each reads the landed tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``.  Jobs that must also write tables
write them into a fresh folder under the session's output root (see
``replyscope.workspace``) and return what they wrote, read back.
"""
