"""Sales attribution and reporting for a seller on several marketplaces, on Apache Spark."""

from tallyline.settings import Settings
from tallyline.sources.inputs import CsvFolder, Database, Frames, ParquetFolder

__all__ = ["CsvFolder", "Database", "Frames", "ParquetFolder", "Settings"]
