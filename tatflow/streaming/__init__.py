"""Structured Streaming jobs that keep the facts and notices current as data lands.

Every job runs with a checkpoint under the shared folder and can be stopped
and restarted at any point.  File sources record which files each micro-batch
took, so a restarted batch sees the same files again; sinks either log their
commits (the file sink) or overwrite exactly the partition of their batch id,
so a replayed batch never adds rows twice.
"""
