"""The music star schema: table specs, builds, the ETL runs and the reports over it."""
