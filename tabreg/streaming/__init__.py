"""Structured Streaming jobs for the readings feed and for CSV files in a landing directory.

Each job is a `StreamJob` bound to an output directory. The `stream_*` functions run a job over all
available input in a data directory and return its result. When called again with the same
`output_dir` they resume from the checkpoint, so they can be scheduled directly. A backlog is
processed `files_per_batch` files at a time.
"""
