"""Batch jobs. Each is a function that takes ``(spark, data_dir, out_dir=None, **options)`` and returns its result.

Common options are ``year`` and ``month``, or ``first_date`` and ``last_date``, and ``sites``: a list of site names,
or a DataFrame with a ``site_id`` column, such as the result of ``resolve_portfolios(..., portfolio=name)``.
Omitted options apply no filter. See ``suntally.warehouse`` for the layout of ``data_dir`` and ``out_dir``.
"""
