"""Structured Streaming jobs: bookings admitted as requests arrive, and sign-ups."""
