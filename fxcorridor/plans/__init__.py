"""Named jobs over a folder of payment tables: ``job(spark, data_dir) -> DataFrame``."""
