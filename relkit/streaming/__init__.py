"""Structured Streaming versions of the loads and of live results.

* ``loads``    -- validated loads of feeds arriving as streams (stored table and
  quarantine kept current, exactly once across restarts).
* ``live``     -- results kept current as rows arrive: postings that drew
  applications, per-day application counts, companies paying above the mean.
* ``removals`` -- removal requests applied as they arrive, with their cascades.
* ``progress`` -- checkpoints and idempotent per-batch outputs shared by the above.
"""
