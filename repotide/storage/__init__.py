"""Storage for histories, reports and job state on any Hadoop-compatible file system."""
