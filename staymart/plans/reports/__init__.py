"""Listing price reports by location, room type, host and day type."""
