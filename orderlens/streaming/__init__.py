"""Incremental and streaming jobs over feed files as they arrive.

Every job here reads its feed with ``spark.readStream`` (one micro-batch per
trigger, files taken oldest first) and keeps its progress in a checkpoint, so
a stopped job resumes where it stopped without losing or repeating a file:

* :mod:`.landing`   -- append arriving order files to a Parquet table.
* :mod:`.report`    -- declined-legitimate report rows and per-state totals.
* :mod:`.merge`     -- upsert arriving order files into a table keyed by id.
* :mod:`.eventtime` -- event-time windows with a lateness bound, the audit of
  late rows, and de-duplication with 24 hours of state.
* :mod:`.recovery`  -- buyers to win back after a decline.
* :mod:`.joins`     -- order stream joined with the payment stream in a time bound.

Deliveries are identified by their arrival time ``recebido_em``; files are
taken in modification-time order, which must follow arrival.  When a
micro-batch carries several deliveries (catching up after an outage, or a
backfill), the event-time jobs still apply each delivery's own watermark, so
results do not depend on how files were grouped into micro-batches.
"""
