"""Plans: the whole warehouse as one lazily built set of DataFrames, the
quality reports over it, and the named queries that read a data folder."""
