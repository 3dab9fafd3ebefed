"""Market basket analysis: find products that are frequently ordered together."""
