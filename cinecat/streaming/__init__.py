"""Structured Streaming jobs.

Sources are folders where files land (Parquet exports of the operational
tables, or delivered CSV files). Every job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off without losing or
repeating input. ``run_available`` processes what has landed and stops, the
way a scheduled job runs. To keep a job running, build its stream with the
module's ``*_stream`` function and pass ``file_sink(...)`` to
``runner.start_continuous`` (a processing-time trigger).

A login-attempt row without an ``attempt_id`` is a clock tick: it advances
event time (closing finished windows) and is never counted.
"""
