"""starloom: turn raw music-app JSON logs and a song catalogue into a checked star schema on Spark.

The package is organised by role:

- ``functions``  column expressions (time parts, surrogate keys, text normalisation)
- ``sources``    reading the given tables and raw JSON text into typed staging DataFrames
- ``operators``  reusable DataFrame operators: lookup joins, latest-per-key, key checks,
                 table storage and physical layout (bucketed, sorted, Z-ordered)
- ``plans``      the music star schema, its builds, the ETL runs and the reports over it
- ``streaming``  Structured Streaming versions of the staging and star builds
"""

from starloom.session import configure_session

__all__ = ["configure_session"]
