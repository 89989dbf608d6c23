"""Listing jobs: each public function of (spark, folder) builds one report.

``folder`` holds the input tables as ``<name>.parquet``. Functions return a
DataFrame and leave the action to the caller, except where a job must write a
zone or collect a bounded statistic (a vocabulary, fill values, a model).
"""
