"""Structured Streaming jobs. Each resumes from its own output directory without losing or duplicating output."""
