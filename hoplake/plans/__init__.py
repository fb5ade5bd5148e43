"""Pipeline jobs that read from and write to the lake, each handling any number of dates per run."""
