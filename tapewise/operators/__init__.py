"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Most take the DataFrame as their first argument. Those in ``returns`` and ``indicators`` take only their settings
and return a ``Formula``, so that several can be computed in a single pass over each symbol's history.
"""
