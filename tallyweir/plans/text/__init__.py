"""Free text: word counts and text archives."""
