"""Structured Streaming jobs. Restatements may arrive arbitrarily late, so there is no watermark:
the stored tables are the state, each micro-batch is merged into them by version, and replaying a
micro-batch after a restart leaves them unchanged."""
