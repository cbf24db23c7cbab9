"""Named queries over a warehouse folder, each a function of ``(spark, data_dir)``.

Each query passes warehouse tables to operators and jobs, using the parameters in ``settings``.
Queries that write output use a new scratch folder; call the job directly to set the output path.
Each ``*_sql`` module provides the DuckDB reference SQL used to test the matching query module.
"""
