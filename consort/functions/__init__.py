"""Time, geospatial and text column expressions that use only Spark built-in functions."""
