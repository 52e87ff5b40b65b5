"""Streaming jobs that process new input files incrementally and keep stored tables up to date.

By default a job processes all available data, stops and returns its table; calling it again with the same ``out_dir``
resumes from its checkpoint. With ``every="5 minutes"`` it keeps running. ``files_per_batch`` limits micro-batch size.

Data can arrive arbitrarily late and must never be dropped, so permanent state is kept in the stored tables and every
batch merge is idempotent and order-independent. Spark's state store holds only the running totals of recent samples;
see ``hourly_totals``.
"""
