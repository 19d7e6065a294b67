"""Models fitted on the trade archive."""
