"""Structured Streaming runs of the warehouse: validation and curation per
micro-batch over the shared change log, and the KPI refresh over the fact's
change stream."""
