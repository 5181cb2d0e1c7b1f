"""Models trained on the sales fact table."""
