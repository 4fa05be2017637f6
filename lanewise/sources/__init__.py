"""I/O for landing directories, Parquet tables and the shared working directory."""
