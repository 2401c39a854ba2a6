"""Reports, jobs, the demand model, data-quality profiles and ingest plans."""
