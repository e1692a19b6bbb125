"""Feed validation against catalog constraints, and deletes and key updates that preserve them."""
