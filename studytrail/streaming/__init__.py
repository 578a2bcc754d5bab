"""Tables updated incrementally by Structured Streaming as logs arrive.

Rows can arrive weeks late and clocks can be off by decades, so this package uses no watermarks.
Rows are never dropped based on event time, and late data corrects previously written results.
"""
