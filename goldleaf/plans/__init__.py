"""The data products' jobs.  Each ``*_job(spark, data_dir)`` function reads the
source tables under ``data_dir`` and returns the job's result as a DataFrame;
the other functions are DataFrame-to-DataFrame steps the jobs are built from."""
