"""Structured Streaming jobs that update warehouse tables incrementally.

Rows may be booked or delivered arbitrarily late, so no job sets a watermark or drops late data.
Where the target table holds everything a job needs between batches, it is the job's only state.
Other jobs use Spark's state store; :func:`tillhouse.streaming.sinks.with_rocksdb_state_store`
keeps that state off the executor heap.
"""
