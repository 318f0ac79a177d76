"""Transit operations reports on Spark.

Reports of passenger counts, fares, punctuality, running times, revenue service and accessibility
over stop visits, fare box rows and scheduled and operated work, as lazy DataFrames; feed quality
checks run before them; ingest of raw files into curated tables; reports kept current while files
stream in; and a batch that writes every report at once.
"""

from headway.config import DEFAULT_SCOPE, DateWindow, Scope
from headway.sources.tables import TransitData

__all__ = ["DEFAULT_SCOPE", "DateWindow", "Scope", "TransitData"]
