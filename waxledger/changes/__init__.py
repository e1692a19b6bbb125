"""Apply the change log to collections and wishlists, and track their history."""
