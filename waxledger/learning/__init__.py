"""Models trained on the catalog: recommendations, year and genre prediction, and user segments."""
