"""Compositions that answer one business question each.

* :mod:`.report`          -- the declined-legitimate report and its file job.
* :mod:`.report_views`    -- summaries of the report (by state, method, ...).
* :mod:`.payment_views`   -- attempt-level analytics (rates, sessions, delays).
* :mod:`.order_views`     -- order-level reconciliation and customer views.
* :mod:`.ledger`          -- the trusted order table and its quarantines.
* :mod:`.allocation`      -- orders for payments that fit none.
* :mod:`.closing`         -- monthly figures at the close and since.
* :mod:`.outages`         -- days on which a method's declines stand out.
* :mod:`.cohorts`         -- customers who come back after their first order.
* :mod:`.attempt_history` -- what was known just before each payment attempt.
* :mod:`.companions`      -- products that the same customers order.
* :mod:`.sketches`        -- approximate answers with bounded error.
* :mod:`.models`          -- thresholds, classifiers and customer segments.
"""
