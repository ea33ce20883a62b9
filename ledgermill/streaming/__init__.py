"""Structured Streaming jobs. None uses a watermark, as statements may arrive arbitrarily late."""
