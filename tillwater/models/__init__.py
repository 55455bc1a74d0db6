"""Models trained on Silver. Predictive models use a time-based train/test split."""
