"""Jobs per API family, each a function of DataFrames returning a DataFrame."""
