"""Reports on sales, margins, returns and baskets. Each takes and returns DataFrames."""
