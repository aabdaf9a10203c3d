"""Reports and analyses, implemented as transformations of the registry DataFrames."""
