"""Reading, checking and storing record tables."""
