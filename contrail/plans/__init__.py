"""Reports and jobs composed from the operators; inputs and outputs are DataFrames."""
