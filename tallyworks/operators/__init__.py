"""DataFrame transformations for use with ``DataFrame.transform``.

Generic operators take column names as arguments. Payment, order and customer operators expect the
column names in ``sources.schemas``. ``skew``, ``ordering`` and ``quantiles`` provide helpers that
avoid single-task bottlenecks from hot keys, global ordering and exact percentiles.
"""
