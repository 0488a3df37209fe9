"""Ready-made batch queries.  Each takes ``(spark, root)``, where ``root`` is a
folder holding the topic captures and the dimension tables as
``<name>.parquet``, and returns a lazy DataFrame."""
