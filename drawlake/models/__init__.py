"""Machine learning jobs that train on the feeds."""
