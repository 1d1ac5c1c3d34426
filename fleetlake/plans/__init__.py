"""Layer pipelines and the jobs built on them.

Every job takes the session and the folder holding the landed tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that publish a
table also write it.
"""
