"""DataFrame transformations that do not depend on storage paths or the current time.

Most are lazy and only build a query plan. Those that reuse a result or need its size materialize
it eagerly in the shared scratch directory (see `feedscope.workspace`).
"""
