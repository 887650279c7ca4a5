"""Structured Streaming jobs. Each run processes the files that have arrived since the previous run, then stops.

Reports and corrections can arrive months late and must not be dropped, so a watermark could never evict state.
The jobs therefore keep their state in tables partitioned by month rather than in the executors'
state stores. Each micro-batch reads only the affected partitions and writes only its own rows.
"""
