"""Publishing, parsing and dispatching of object-store upload notifications."""
