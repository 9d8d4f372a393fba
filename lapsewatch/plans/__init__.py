"""End-to-end jobs and named reports over a folder of input tables.

Every public function here takes a ``SparkSession`` and the folder that
holds the input tables and returns a DataFrame; jobs that write tables
do so below a fresh run folder inside the shared ``spark.checkpoint.dir``.
"""
