"""Jobs that read the tables under a data folder and return one result each.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the tables as
``<name>.parquet``. Jobs that write tables or models put them in a fresh
folder under the session's checkpoint directory (see
``riskforge.sources.workspace``) unless an output folder is given.
"""
