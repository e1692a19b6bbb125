"""Common listing and metric queries that each need only one or two DataFrame transformations."""
