"""DataFrame operators.  Each takes and returns DataFrames and builds only a
logical plan; nothing is collected to the driver."""
