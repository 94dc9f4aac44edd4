"""Jobs: each function takes a Spark session and the folder holding the
tables, and returns the result DataFrame of one analysis.  Nothing runs until
the caller acts on the result."""
