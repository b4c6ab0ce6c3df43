"""The feature table (one labelled row per delivered order) and its related jobs."""
