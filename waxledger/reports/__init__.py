"""Standard reports on albums and collections, and the job that publishes them."""
