"""What every job needs from its surroundings: a session, file access and shared scratch space."""
