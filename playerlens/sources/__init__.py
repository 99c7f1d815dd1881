"""Inputs: Parquet readers with column checks, the event feed's declared
schema, and ad-hoc SQL over named inputs."""
