"""Storage for results and intermediate tables on any file system accessible to Spark."""
