"""Silver and Gold operators: DataFrame in, DataFrame out."""
