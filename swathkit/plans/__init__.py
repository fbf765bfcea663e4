"""Runnable jobs and reports, composed from sources, operators and sinks.

Every plan takes a Spark session and ``data_dir``, the directory of input tables, and returns its main result.
Plans that write files also take ``output_dir``; if omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path. If ``files`` is set, a plan reads its raw documents from that file,
directory or glob pattern instead of the input table.
"""
