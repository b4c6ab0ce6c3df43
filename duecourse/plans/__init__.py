"""The marketplace's batch jobs.

Each job takes a SparkSession and the raw table directory and returns a DataFrame. Jobs that publish
results also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Job steps are DataFrame transformations that can be used independently.
"""
