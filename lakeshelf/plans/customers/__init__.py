"""Customer and digital-event reports."""
