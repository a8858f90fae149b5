"""Job entry points: each takes a SparkSession and an extract directory, and returns a DataFrame.

Jobs that write files also take ``work_dir``, the root of a
:class:`~shelfready.sources.workspace.Workspace`. Reuse the same directory to persist the cache,
history and streaming checkpoints across runs. If it is omitted, the job creates a new workspace in
the cluster's shared directory.
"""
