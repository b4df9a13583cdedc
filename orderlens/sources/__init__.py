"""Feed schemas, readers and writers.

* :mod:`orderlens.sources.schemas` -- the declared feed and report schemas.
* :mod:`orderlens.sources.tables`  -- landed Parquet tables of a data folder.
* :mod:`orderlens.sources.files`   -- delivered gzip CSV / JSON Lines files.
* :mod:`orderlens.sources.lines`   -- raw delivered lines parsed with Spark.
* :mod:`orderlens.sources.sinks`   -- Parquet output with explicit save modes.
"""
