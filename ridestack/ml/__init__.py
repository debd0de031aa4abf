"""Models trained with ``pyspark.ml`` on the analysis features."""
