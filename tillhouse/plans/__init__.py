"""Job definitions. Each reads from a workspace, persists any outputs and returns its result.

Every public function has the signature `job(spark, source, *, options) -> DataFrame` and is also a
`python -m tillhouse` command. `source` is a `Workspace` or the path to an extract directory.
"""
