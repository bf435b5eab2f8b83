"""Structured Streaming jobs.

Each job takes a streaming DataFrame, e.g. from ``sources.inputs.read_stream``, and incrementally updates a table in
``out_dir``. Late rows are never dropped and duplicates are never double-counted, so the table always matches the batch
job's output for the rows received so far. When restarted with the same ``out_dir``, a job resumes from its
checkpoint.

``every`` is the trigger interval, e.g. '1 minute'. If set, the job runs until stopped; otherwise it processes all
available data and exits.
"""
