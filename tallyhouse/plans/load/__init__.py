"""Load staged rows into the eight warehouse tables and build the fact view.

``screens`` filters each table's rows, ``steps`` writes them, ``runner`` validates and publishes, and
``tables``, ``refresh`` and ``strict`` define the jobs.
"""
