"""Predefined jobs. Each takes a SparkSession and a data folder and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a scratch folder that lasts for
the lifetime of the application. Unless documented otherwise, jobs use the ratings with a non-null
timestamp and a finite value, and do not deduplicate them.

Jobs that need a holdout set compute the standard split, unless ``split_dir`` points to the output
of ``train_validation_split`` or ``bucketed_split``. Reusing a saved split avoids recomputing it in
each downstream job, and a bucketed split also avoids shuffles in the effect models.

Most modules have a companion ``_sql`` module with straightforward DuckDB reference queries for the
same results. The tests compare the two.
"""
