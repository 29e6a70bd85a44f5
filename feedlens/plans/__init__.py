"""End-to-end jobs: each reads a data folder of ``<table>.parquet`` tables, runs operators
and writes its sinks under the shared folder, and returns its main result lazily."""
