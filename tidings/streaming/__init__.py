"""Structured Streaming forms of the jobs, with checkpoints and exactly-once sinks.

Every stream writes through a checkpointed sink (a file sink's metadata log,
or ``foreachBatch`` writes keyed by batch id), so a stop and restart from the
checkpoint neither loses nor repeats output. Offline, the queue is a folder
of record files with the queue's declared schema.
"""
