"""Structured Streaming jobs over the servicing feed and the loan book."""
