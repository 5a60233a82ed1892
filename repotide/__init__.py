"""Long-term analytics of software-repository activity on Apache Spark."""

__version__ = "0.1.0"
