"""DataFrame operators of the engagement service; each takes and returns DataFrames."""
