"""Revisions to published values between releases."""
