"""Warehouse operators: validation, change capture and merge, surrogate keys,
the dimensional model, ranks and KPIs.  All are DataFrame-to-DataFrame
functions with time passed in explicitly."""
