"""snoutline: Spark jobs for a lost-and-found pet photo service and its breed-image datasets.

The package is a set of DataFrame operators (``operators``), column expressions
(``functions``), readers and writers (``sources``), end-to-end jobs over a folder of
input tables (``plans``) and Structured Streaming jobs (``streaming``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
