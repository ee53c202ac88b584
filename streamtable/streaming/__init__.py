"""Running streaming queries to completion, and keyed-state operators."""
