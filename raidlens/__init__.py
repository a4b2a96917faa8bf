"""raidlens: raid combat-log analytics on Spark.

Landed provider payloads (JSON text in Parquet) are parsed into typed report
tables, de-duplicated across overlapping uploads, filtered to each team's core
roster and ranked by the built-in checks, for many guilds and boss scopes in
one plan.
"""

from raidlens.options import Options

__all__ = ["Options"]
