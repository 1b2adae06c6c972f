"""Sources and sinks: typed table readers, the raw CSV feed, CSV files and job outputs."""
