"""Word counts, hour histograms and star/galaxy classification on Apache Spark."""

__version__ = "0.1.0"
