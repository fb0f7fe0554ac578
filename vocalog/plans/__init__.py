"""Jobs that apply operators to input DataFrames and publish a table and reports to an output folder."""
