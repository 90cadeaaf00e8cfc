"""Read and write tables, CSV files and models on any file system that Spark supports."""
