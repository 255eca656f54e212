"""The recurring load over arriving workbooks as a Structured Streaming query."""
