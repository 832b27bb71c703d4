"""Incremental jobs that keep a result current while input files arrive."""
