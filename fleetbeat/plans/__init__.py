"""End-to-end jobs of the form job(spark, data_dir) -> DataFrame, with their reference SQL."""
