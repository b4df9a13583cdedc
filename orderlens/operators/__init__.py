"""DataFrame -> DataFrame building blocks.

* :mod:`.filters`    -- payment and order filters (declined, legitimate, year).
* :mod:`.columns`    -- derived columns: totals, doubles, year, parsed times.
* :mod:`.joins`      -- the order/payment equi-join and its anti-joins.
* :mod:`.versions`   -- current order versions, payment de-duplication, history.
* :mod:`.sequence`   -- skew-safe ordered scans (position, previous row, runs).
* :mod:`.stats`      -- exact order statistics from value histograms.
* :mod:`.validation` -- contract checks that split accepted and rejected rows.
* :mod:`.profiles`   -- completeness, spelling and delivery profiles.
"""
