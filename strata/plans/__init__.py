"""The bronze, silver and gold jobs, composed from ``strata.operators``."""
