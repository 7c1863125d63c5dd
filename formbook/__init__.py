"""Horse-racing features, betting analysis and models as Spark jobs."""

__version__ = "0.1.0"
