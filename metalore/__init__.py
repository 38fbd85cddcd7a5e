"""metalore: meta-learning over experiment histories on Apache Spark.

The library profiles stored datasets (statistical, information-theoretic and
complexity meta-features), cleans and encodes their features, ingests the run
history of preprocessing and pipeline searches, builds a knowledge base of the
best pipelines per dataset, recommends pipelines for a new dataset from its
nearest profiled neighbours and predicts whether a preprocessing chain will
match or beat a plain baseline.

Every operator is a function from DataFrames to a DataFrame; fitted state is
kept in small tables or ``pyspark.ml`` models.  ``metalore.jobs`` holds one
entry point per job, each reading its input tables from a folder.
"""

__version__ = "0.1.0"
