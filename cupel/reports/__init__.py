"""Reports on the star schema. Sums ignore null amounts and include every row produced by join fan-out."""
