"""Models trained on warehouse data. Predictive models use only data from before their cutoff date."""
